"""Repair of conversations whose turns are missing, blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn. The cheapest edits that make one so are found by iterative-deepening A*: a depth-first search
tries edits in the order of their letters within a bound on the cost, and the bound grows until a way
is found. What it learns about positions that failed is kept, so no position is searched twice at the
same cost. The first way found is the cheapest, and of equally cheap ones the least in letters.

A conversation may be longer than any task should hold, so it is searched in stretches of turns, once
for each state in which a stretch may begin and end. Stretches are then joined, many at a time and as
often as needed, and the best way through all of them is handed back down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from math import inf

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.work import stored
from quarry.operators.vectors import with_row_ids

WHITE = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
CUT_OFF = 3
#: What the last turn was, and END where a sound conversation is complete.
START, SYSTEM, USER, ASSISTANT, END = range(5)
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}
STRETCH = 128
JOINED = 1024

OPTIONS = "options array<struct<entry int, exit int, cost long, place int, way string>>"


def after(state: int, initial: str) -> int | None:
    """State after a turn whose role has this initial, or None where that turn may not stand."""
    if initial == "s":
        return SYSTEM if state == START else None
    return FOLLOWS[state] if initial == ("a" if state == USER else "u") else None


def cheapest_edits(initials: str, faults: str, entry: int = START, goal: int = END) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from ``entry`` to ``goal``; None if none do.

    Each turn has the initial of its role and a fault: b blank, d duplicate, t truncated, or a dot.
    Turns are only inserted before another one, unless the conversation ends here.
    """
    turns = len(initials)
    least = [0] * (turns + 1)
    for i in range(turns - 1, -1, -1):
        least[i] = least[i + 1] + {".": 0, "t": CUT_OFF}.get(faults[i], COSTS[DELETE])
    learned: dict[tuple[int, int], float] = {}

    def search(i: int, state: int, bound: float) -> str | float:
        """The letters of a way within ``bound``, or what a way costs at least."""
        if bound < 0:
            return 0
        if i == turns and goal != END:
            return "" if state == goal else inf
        if i == turns and state in (START, ASSISTANT):
            return ""
        if goal < USER and state > goal:
            return inf
        if (needs := learned.get((i, state), least[i])) > bound:
            return needs
        stays = i < turns and faults[i] in ".t"
        extra = CUT_OFF if i < turns and faults[i] == "t" else 0
        kept = after(state, initials[i]) if stays else None
        needs = inf
        for edit, j, to, cost in ((DELETE, i + 1, state if i < turns else None, 0), (INSERT, i, FOLLOWS[state], 0),
                                  (KEEP, i + 1, kept, extra), (REROLE, i + 1, FOLLOWS[state] if stays else None, extra)):
            if to is None:
                continue
            cost += COSTS[edit]
            found = search(j, to, bound - cost)
            if isinstance(found, str):
                return edit + found
            needs = min(needs, cost + found)
        learned[i, state] = needs
        return needs

    bound: float = least[0]
    while not isinstance(found := search(0, entry, bound), str):
        if found == inf:
            return None
        bound = found
    return int(bound), found


def _ranked(ways: dict[tuple[int, int], tuple[int, str, str]]) -> list[dict]:
    """Options from (cost, order, way) by entry and exit; ``place`` orders those with the same entry."""
    place = {key: sum(k[0] == key[0] and ways[k][1] < ways[key][1] for k in ways) for key in ways}
    return [{"entry": a, "exit": b, "cost": cost, "place": place[a, b], "way": way} for (a, b), (cost, _, way) in ways.items()]


def _search_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        options = []
        for row in batch.itertuples(index=False):
            ways = {}
            for entry in [START] if row.node == 0 else range(END):
                for goal in [END] if row.node == row.nodes - 1 else range(END):
                    if found := cheapest_edits(row.initials, row.faults, entry, goal):
                        ways[entry, goal] = (found[0], found[1], found[1])
            options.append(_ranked(ways))
        illegal = [sum(a + b not in LEGAL for a, b in pairwise([*row.before, *row.initials])) for row in batch.itertuples()]
        yield batch.assign(options=options, illegal=illegal).drop(columns=["initials", "before"])


def _join_stretches(nodes: pd.DataFrame) -> pd.DataFrame:
    """One node from neighbouring ones. Its ways list the exit of each; ranks of equal cost decide from left to right."""
    nodes = nodes.sort_values("node")
    best = {(s, s): (0, "", "") for s in range(END)}
    for options in nodes["options"]:
        reached: dict[tuple[int, int], tuple[int, str, str]] = {}
        for (entry, middle), (cost, order, way) in best.items():
            for o in options:
                if o["entry"] == middle:
                    new = (cost + o["cost"], order + str(o["place"]), way + str(o["exit"]))
                    reached[entry, o["exit"]] = min(new, reached.get((entry, o["exit"]), new))
        best = reached
    first = nodes.iloc[0]
    return pd.DataFrame({"conv_id": [first["conv_id"]], "node": [first["node"] // JOINED],
                         "nodes": [-(-first["nodes"] // JOINED)], "options": [_ranked(best)]})


def _chosen(stretches: DataFrame) -> DataFrame:
    """Each stretch with the cost and the letters of its part of the best way."""
    levels = [stretches]
    while not levels[-1].where("nodes > 1").isEmpty():
        split = levels[-1].where("nodes > 1").select("conv_id", "node", "nodes", "options")
        levels.append(stored(split.groupBy("conv_id", F.expr(f"node div {JOINED}")).applyInPandas(
            _join_stretches, f"conv_id long, node long, nodes long, {OPTIONS}"), "joined-turns"))
    wanted = None
    for level in reversed(levels):
        rows = level.where("nodes = 1").withColumns({"entry": F.lit(START), "exit": F.lit(END)})
        if wanted is not None:
            rows = rows.unionByName(level.join(wanted, ["conv_id", "node"]))
        rows = rows.withColumn("option", F.filter("options", lambda o: (o["entry"] == F.col("entry")) & (o["exit"] == F.col("exit")))[0])
        exits = F.transform(F.split("option.way", ""), lambda d: d.cast("int"))
        steps = F.transform(exits, lambda to, i: F.struct(
            (F.col("node") * JOINED + i).alias("node"), F.when(i == 0, F.col("entry")).otherwise(F.get(exits, i - 1)).alias("entry"), to.alias("exit")))
        wanted = rows.select("conv_id", F.inline(steps))
    return rows.withColumns({"cost": F.col("option.cost"), "way": F.col("option.way")}).drop("options", "option", "exit")


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each edit, with the number of its turn and the role that it gives."""
    for batch in batches:
        rows = []
        for s in batch.itertuples(index=False):
            state, turn = s.entry, 0
            for step, edit in enumerate(s.way):
                role = None
                if edit in (INSERT, REROLE):
                    state = FOLLOWS[state]
                    role = ROLES[state]
                elif edit == KEEP:
                    state = SYSTEM if s.roles[turn] == "s" else FOLLOWS[state]
                rows.append((s.conv_id, s.node, step, edit, None if edit == INSERT else s.first_row + turn, role))
                turn += edit != INSERT
        frame = pd.DataFrame(rows, columns=["conv_id", "node", "step", "edit", "row_id", "new_role"])
        yield frame.assign(row_id=frame["row_id"].astype("Int64"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and a report with one row per conversation.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns stand in the order of
    ``turn``, nulls first, those with the same number by role and text. A null role or text counts as
    empty, and rows without a conv_id take no part. No rows give two empty results.

    The first fault of a turn counts: blank, duplicate (role and text stood earlier) or truncated (the
    last character is no ``.!?``). Blank and duplicate turns go (4); a new role, an inserted empty turn and a
    truncated turn that stays cost 3 each.

    Repaired turns: conv_id, node and step (their order), edit, turn, role, text. Report: conv_id, gaps
    in the numbering, blank, duplicate, truncated, illegal (neighbours whose roles may not follow one
    another), cost, and audit, the letters of all edits: delete, insert, keep, rerole.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("tie"))
    rows = with_row_ids(rows, ["conv_id", "turn", "role", "text", "tie"]).drop("tie")
    content = F.rtrim("text", F.lit(WHITE))
    marked = rows.select(
        "conv_id", "turn", "row_id", F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial"), (content == "").alias("blank"),
        F.substring(content, -1, 1).isin(".", "!", "?").alias("closed"),
        F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"), 256)).alias("digest"))
    marked = stored(marked, "marked-turns")
    first_seen = marked.groupBy("conv_id", "digest").agg(F.min("row_id").alias("row_id")).select("row_id", F.lit(True).alias("new"))
    fault = (F.when(F.col("blank"), "b").when(F.col("new").isNull(), "d").when(~F.col("closed"), "t").otherwise("."))
    spans = marked.groupBy("conv_id", "turn").agg(F.min("row_id").alias("first"), F.count("*").alias("n")).groupBy("conv_id").agg(
        F.min("first").alias("first"), F.sum("n").alias("turns"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))

    # The last turn of a stretch also goes to the next one, which looks at the roles on both sides of the cut.
    place = F.col("row_id") - F.col("first")
    node = F.expr(f"(row_id - first) div {STRETCH}")
    cut = ((place + 1) % STRETCH == 0) & (place + 1 < F.col("turns"))
    placed = marked.join(first_seen, "row_id", "left").join(spans, "conv_id").select(
        "conv_id", "row_id", "initial", fault.alias("fault"), F.ceil(F.col("turns") / STRETCH).alias("nodes"),
        F.inline(F.when(cut, F.array(F.struct(node.alias("node"), F.lit(False).alias("guest")),
                                     F.struct((node + 1).alias("node"), F.lit(True).alias("guest"))))
                 .otherwise(F.array(F.struct(node.alias("node"), F.lit(False).alias("guest"))))))
    listed = placed.groupBy("conv_id", "node", "nodes").agg(
        F.array_sort(F.collect_list(F.struct("row_id", "guest", "initial", "fault"))).alias("all"))
    own = F.filter("all", lambda t: ~t["guest"])
    listed = listed.select("conv_id", "node", "nodes", own[0]["row_id"].alias("first_row"),
                           F.array_join(F.filter("all", lambda t: t["guest"])["initial"], "").alias("before"),
                           F.array_join(own["initial"], "").alias("initials"), F.array_join(own["fault"], "").alias("faults"))
    stretches = stored(listed.withColumn("roles", F.col("initials")).mapInPandas(
        _search_stretches, f"conv_id long, node long, nodes long, first_row long, faults string, roles string, {OPTIONS}, illegal long"), "turn-stretches")

    chosen = stored(_chosen(stretches), "turn-edits")
    counts = [F.sum(F.length("faults") - F.length(F.replace("faults", F.lit(letter), F.lit("")))).alias(name)
              for letter, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))]
    report = chosen.groupBy("conv_id").agg(
        *counts, F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.array_sort(F.collect_list(F.struct("node", "way")))["way"], "").alias("audit"))
    report = report.join(spans.select("conv_id", "gaps"), "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    edits = chosen.mapInPandas(_edits, "conv_id long, node long, step int, edit string, row_id long, new_role string")
    order = ["conv_id", "node", "step", "edit"]
    kept = edits.where(F.col("edit").isin(KEEP, REROLE)).join(rows.drop("conv_id"), "row_id").select(
        *order, "turn", F.coalesce("new_role", "role").alias("role"), "text")
    added = edits.where(F.col("edit") == INSERT).select(
        *order, F.lit(None).cast("long").alias("turn"), F.col("new_role").alias("role"), F.lit("").alias("text"))
    return kept.unionByName(added), report


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its ``role:text`` lines.

    A digest takes its input in order, so one task reads all turns of a conversation, one after the
    other; it holds no more than a batch of them.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"], strict=True):
                line = f"{role}:{text}"
                if conv_id != conversation:
                    if conversation is not None:
                        done.append((conversation, state.hexdigest()))
                    conversation, state = conv_id, hashlib.sha256()
                else:
                    line = "\n" + line
                state.update(line.encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if conversation is not None:
            yield pd.DataFrame([(conversation, state.hexdigest())], columns=["conv_id", "sha256"])

    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "node", "step").select(
        "conv_id", "role", "text").mapInPandas(digest, "conv_id long, sha256 string")
