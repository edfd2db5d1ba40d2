"""A copy of the request log without user ids that gives the same reports."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.servicelog import parse_service_log, usable_lines


def pseudonymised(lines: DataFrame, secret: bytes) -> DataFrame:
    """Usable lines with the user id replaced by a token; everything from the first tab on stays as it is.

    A token is the keyed hash (HMAC-SHA-256) of the id: the same for the same id and secret, and of no
    use to anyone without the secret. An empty id stays empty. The secret travels inside the function, not as
    a literal, because Spark writes literals to its plans, event logs and error messages.
    """
    if len(secret) < 16:
        raise ValueError("the secret must have at least 16 bytes")

    @F.pandas_udf("string")
    def token(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.digest(secret, i.encode("utf-8", "surrogatepass"), hashlib.sha256).hex() if i else i)

    # The parser hands line_no through, and with it the line itself.
    usable = usable_lines(parse_service_log(lines.withColumn("line_no", F.struct("line_no", "value"))))
    rest = F.expr("substr(line_no.value, instr(line_no.value, '\\t'))")
    return usable.select("file_name", "line_no.line_no", F.concat(token("user_id"), rest).alias("value"))
