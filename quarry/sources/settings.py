"""Job settings: a small properties table read into a Python dict.

The settings table is configuration (a handful of ``setting, value`` rows),
not data, so it is read to the driver once to build the plan. Only the known
settings are read, so a wrong path can never pull a data table into the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quarry.session import table_path
from quarry.sources.tables import SETTINGS_SCHEMA, read_table

SETTING_NAMES = ("ExceptionNames", "label_marker", "metric_prefix", "LEAST_DIM_FACT", "error_code", "search_word",
                 "track_keywords", "stream_lang", "num_features", "train_fraction", "split_seed")


@dataclass(frozen=True)
class JobSettings:
    """Typed view of the job parameters."""

    categories: tuple[str, ...] = ()
    label_marker: str = "svc.record"
    metric_prefix: str = "SVC"
    least_dim_fact_text: str = "0"
    error_code: str = "-6015"
    search_word: str = ""
    track_keywords: tuple[str, ...] = ()
    stream_lang: str = "en"
    num_features: int = 1000
    train_fraction: float = 0.4
    split_seed: int = 11

    @property
    def least_dim_fact(self) -> int:
        """The smallest value a report row may have; only jobs that ask for it fail on a bad setting."""
        return parse_whole_number("LEAST_DIM_FACT", self.least_dim_fact_text)


def parse_category_list(text: str | None) -> tuple[str, ...]:
    """Comma list, each name trimmed, empty names dropped, order kept."""
    if not text:
        return ()
    return tuple(p.strip() for p in text.split(",") if p.strip())


def parse_whole_number(name: str, text: str | None) -> int:
    """A whole number setting; anything else is an error, never a silent default."""
    s = (text or "").strip()
    body = s[1:] if s[:1] in "+-" else s
    if not body.isdigit() or not body.isascii():
        raise ValueError(f"setting {name} must be a whole number, got {text!r}")
    return int(s)


def settings_from_dict(raw: dict[str, str]) -> JobSettings:
    """Build typed settings from raw property text."""
    d = JobSettings()
    return JobSettings(
        categories=parse_category_list(raw.get("ExceptionNames")),
        label_marker=raw.get("label_marker", d.label_marker),
        metric_prefix=raw.get("metric_prefix", d.metric_prefix).strip(),
        least_dim_fact_text=raw.get("LEAST_DIM_FACT", "0"),
        error_code=raw.get("error_code", d.error_code).strip(),
        search_word=raw.get("search_word", d.search_word).strip(),
        track_keywords=tuple(k.lower() for k in parse_category_list(raw.get("track_keywords"))),
        stream_lang=raw.get("stream_lang", d.stream_lang).strip(),
        num_features=parse_whole_number("num_features", raw.get("num_features", "1000")),
        train_fraction=float(raw.get("train_fraction", d.train_fraction)),
        split_seed=parse_whole_number("split_seed", raw.get("split_seed", "11")),
    )


def read_raw_settings(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """The ``job_settings`` table of ``data_dir`` as a dict of raw strings."""
    df = read_table(spark, data_dir, "job_settings")
    return {r["setting"]: r["value"] for r in df.where(F.col("setting").isin(*SETTING_NAMES)).collect()}


_MEMO: dict[tuple, JobSettings] = {}


def _version(spark: SparkSession, path: str) -> tuple:
    """Modification times and sizes of the files under ``path``: changes whenever the table is rewritten."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return ()
    return tuple(sorted((st.getPath().getName(), st.getModificationTime(), st.getLen())
                        for st in fs.listStatus(p)))


def load_settings(spark: SparkSession, data_dir: str) -> JobSettings:
    """Typed settings read from the ``job_settings`` table of ``data_dir``.

    Parsed settings are remembered per session and table version, so queries
    run one after another do not each start a Spark job for the same few rows;
    a rewritten table is read again.
    """
    path = table_path(data_dir, "job_settings")
    key = (spark.sparkContext.applicationId, path, _version(spark, path))
    if key not in _MEMO:
        _MEMO[key] = settings_from_dict(read_raw_settings(spark, data_dir))
    return _MEMO[key]


def parse_properties(text: str) -> dict[str, str]:
    """``key=value`` (or ``key: value``) lines of a properties file; ``#`` and ``!`` start comments."""
    out: dict[str, str] = {}
    for line in text.splitlines():
        line = line.strip()
        if not line or line[0] in "#!":
            continue
        cut = min((i for i in (line.find("="), line.find(":")) if i >= 0), default=-1)
        if cut < 0:
            out[line] = ""
        else:
            out[line[:cut].strip()] = line[cut + 1:].strip()
    return out


def load_settings_from(spark: SparkSession, path: str) -> JobSettings:
    """Settings from a ``setting, value`` parquet table or a properties file."""
    if path.endswith(".properties") or path.endswith(".txt"):
        named = r"^\s*(" + "|".join(SETTING_NAMES) + r")\s*[=:]"
        rows = spark.read.text(path).where(F.col("value").rlike(named)).collect()
        return settings_from_dict(parse_properties("\n".join(r["value"] for r in rows)))
    df = spark.read.schema(SETTINGS_SCHEMA).parquet(path)
    return settings_from_dict({r["setting"]: r["value"] for r in df.where(F.col("setting").isin(*SETTING_NAMES)).collect()})
