"""Exact tokenisation of large collections: a word is encoded once per worker, not once per occurrence."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
#: A word with the one blank before it, or a run of white space less the blank that belongs to the next word.
CHUNK = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]")
#: Texts where a cut before every blank would not do: runs of white space, or the mark that the cut uses.
UNEVEN = f" [{WHITE}]| $|\\x00"
#: A plain word, then what stands after it; every supported tokenizer ends a token between the two.
WORD = "(?s)^(?P<word> ?[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>|[!-&(-/:-@\\[-`{-~\\n].*)$"
CACHED = 600_000
LONGEST_CACHED = 64
WORDS_A_CALL = 500
BYTES_A_CALL = 4 << 20


class Packed:
    """Runs of ids back to back."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.ids, self.lengths = ids, lengths

    def take(self, index: np.ndarray) -> Packed:
        """The runs that ``index`` names, in its order."""
        lengths = self.lengths[index]
        shift = (np.cumsum(self.lengths) - self.lengths)[index] - (np.cumsum(lengths) - lengths)
        at = np.repeat(shift, lengths)
        at += np.arange(len(at))
        return Packed(self.ids[at], lengths)


class TextEncoder:
    """Token ids of texts, packed as little-endian unsigned integers of ``width`` bytes.

    Texts are cut where no token of a byte-pair tokenizer that splits at white space can reach
    across, so the joined ids of the pieces are the ids of the whole text. Most words are found in
    the cache, whose size is bounded. As the tokenizer does by default, added tokens such as
    ``<|endoftext|>`` keep their own id where a text contains them.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self._tokenizer.get_vocab()
        self.width = 2 if max(vocabulary.values()) < 1 << 16 else 4
        self._cache: dict[str, bytes] = {}
        plain, capital, after_blank = self._ids(["word", "Word", " word"])
        self._folds_case, self._drops_blanks = plain == capital, plain == after_blank
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._closes_word = None
        if suffix and self._drops_blanks:
            self._closes_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._closes_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

        added = self._tokenizer.get_added_tokens_decoder()
        self._added = {token.content: self.pack([i]) for i, token in added.items()}
        self._at_added = re.compile(f"({'|'.join(map(re.escape, sorted(self._added, key=len, reverse=True)))})") if added else None
        #: Tokens that also take blanks, or depend on their neighbours or on normalised text, are left to the tokenizer.
        self._cuts = not any(t.lstrip or t.rstrip or t.single_word or t.normalized for t in added.values())

    def pack(self, ids: Iterable[int]) -> bytes:
        return np.fromiter(ids, dtype=f"<u{self.width}").tobytes()

    def _ids(self, texts: Sequence[str]) -> list[bytes]:
        return [self.pack(e.ids) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of plain words. Where the last token of a word is marked as such, many go in one call."""
        if self._closes_word is None:
            return self._ids(words)
        out: list[bytes] = []
        for i in range(0, len(words), WORDS_A_CALL):
            joined = self._ids([" ".join(words[i:i + WORDS_A_CALL])])[0]
            ends = (np.flatnonzero(self._closes_word[np.frombuffer(joined, f"<u{self.width}")]) + 1) * self.width
            out += [joined[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
        return out

    def _packed(self, strings: pa.Array, encode) -> tuple[Packed, np.ndarray]:
        """Ids of the distinct ``strings``, and for each string which of them it is."""
        coded = strings.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        found = [self._cache.get(s) for s in distinct]
        fresh = [s for s, ids in zip(distinct, found, strict=True) if ids is None]
        new = dict(zip(fresh, encode(fresh), strict=True))
        found = [new[s] if ids is None else ids for s, ids in zip(distinct, found, strict=True)]
        if len(self._cache) > CACHED:
            self._cache.clear()
        self._cache.update((s, ids) for s, ids in new.items() if len(s) <= LONGEST_CACHED)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // self.width
        return Packed(np.frombuffer(b"".join(found), f"<u{self.width}"), lengths), coded.indices.to_numpy()

    def _join(self, pieces: pa.Array, counts: np.ndarray) -> list[bytes]:
        """Ids of texts that consist of ``counts`` pieces each."""
        coded = pieces.dictionary_encode()
        parts = pc.extract_regex(coded.dictionary, WORD)
        plain = parts.is_valid()
        words = pc.if_else(plain, parts.field("word"), "")
        if self._drops_blanks:
            words = pc.utf8_ltrim(words, " ")
        if self._folds_case:
            words = pc.utf8_lower(words)
        heads, which_head = self._packed(words, self._encode_words_or_none)
        tails, which_tail = self._packed(pc.if_else(plain, parts.field("rest"), coded.dictionary), self._ids)
        both = Packed(np.concatenate([heads.ids, tails.ids]), np.concatenate([heads.lengths, tails.lengths]))
        halves = both.take(np.column_stack([which_head, which_tail + len(heads.lengths)]).ravel())
        distinct = Packed(halves.ids, halves.lengths.reshape(-1, 2).sum(axis=1))
        whole = distinct.take(coded.indices.to_numpy())
        tokens = np.concatenate([[0], np.cumsum(whole.lengths)])
        ends = tokens[np.cumsum(counts)] * self.width
        packed = whole.ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _encode_words_or_none(self, words: list[str]) -> list[bytes]:
        some = [w for w in words if w]
        ids = iter(self._encode_words(some))
        return [next(ids) if w else b"" for w in words]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Packed ids of whole texts; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self._cuts:
            return self._ids(texts.to_pylist())
        if self._at_added is None:
            return self._encode_plain(texts)
        marked = pc.match_substring_regex(texts, self._at_added.pattern).to_numpy(zero_copy_only=False)
        if not marked.any():
            return self._encode_plain(texts)
        plain = iter(self._encode_plain(texts.filter(pa.array(~marked))))
        cut = [self._at_added.split(t) for t in texts.filter(pa.array(marked)).to_pylist()]
        between = iter(self._encode_plain(pa.array([p for row in cut for p in row[::2]], pa.large_string())))
        whole = iter([b"".join(self._added[p] if i % 2 else next(between) for i, p in enumerate(row)) for row in cut])
        return [next(whole if has_added else plain) for has_added in marked]

    def _encode_plain(self, texts: pa.Array) -> list[bytes]:
        """Packed ids of texts without added tokens."""
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // BYTES_A_CALL
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
        return [ids for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a for ids in self._encode_some(texts[a:b])]

    def _encode_some(self, texts: pa.Array) -> list[bytes]:
        uneven = pc.match_substring_regex(texts, UNEVEN).to_numpy(zero_copy_only=False)
        even = texts.filter(pa.array(~uneven))
        pieces = pc.split_pattern(pc.replace_substring(even, " ", "\0 "), "\0")
        plain = iter(self._join(pieces.flatten(), pc.list_value_length(pieces).to_numpy()) if len(even) else [])
        odd = [CHUNK.findall(t) for t in texts.filter(pa.array(uneven)).to_pylist()]
        other = iter(self._join(pa.array([p for row in odd for p in row], pa.large_string()),
                                np.array([len(row) for row in odd])) if odd else [])
        return [next(other if odd_one else plain) for odd_one in uneven]


@cache
def shared_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this Python worker, which keeps its known words from one task to the next."""
    return TextEncoder(tokenizer_file)


def widened(packed: bytes, width: int) -> bytes:
    """The same ids as little-endian unsigned 32-bit integers."""
    return np.frombuffer(packed, dtype=f"<u{width}").astype("<u4").tobytes()
