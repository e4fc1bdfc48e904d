"""Conversations as token sequences for training, with a mask over what is to be learned.

Each turn's text is encoded on its own, and reserved ids that no text can produce mark where
a turn starts, who speaks and where it ends.  Text that spells out a marker is escaped first,
so the decoded string shows which markers are real and can be turned back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tablesync.llm.bpe import Codec

# Marker of a turn's start for each role, then of its end; ids follow the vocabulary's last.
START = {"system": "### System: ", "user": "### User: ", "assistant": "### Assistant: "}
OTHER = "### Other: "  # followed by the role as text and an end marker
END = " </turn>\n"
FIRST_ID = 50_256
IDS = {marker: FIRST_ID + k for k, marker in enumerate([*START.values(), OTHER, END])}
CONTROL = r"(\\*)(###|</turn>)"
ESCAPED = r"\\(\\*)(###|</turn>)"


def escape(text: Column) -> Column:
    """Put a backslash before each marker string, and before backslashes that precede one."""
    return F.regexp_replace(text, CONTROL, r"\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2")


def format_conversations(turns: DataFrame, codec: Codec) -> DataFrame:
    """One row for each conversation: conv_id, ``ids``, and ``learn``, the ranges of ids that
    hold assistant text, as (start, end) from running sums of segment lengths.

    Turns are in the order of ``turn``, nulls first, ties by role and text.  Null text and role
    count as empty; rows without a conv_id form one conversation.  Other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    known = role.isin(*START)
    marker = F.lit(IDS[OTHER])
    for name, string in START.items():
        marker = F.when(role == name, IDS[string]).otherwise(marker)
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), marker.alias("marker"))
    rows = rows.select("*", codec.encode(escape(F.col("text"))).alias("body"), codec.encode(F.when(known, "").otherwise(escape(F.col("role")))).alias("speaker"))
    end = F.array(F.lit(IDS[END]))
    head = F.concat(F.array("marker"), F.when(F.col("marker") == IDS[OTHER], F.concat("speaker", end)).otherwise(F.array().cast("array<int>")))
    turn = F.struct("turn", "role", "text", head.alias("head"), "body")
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def add(a: Column, t: Column) -> Column:
        start = a["at"] + F.size(t["head"])
        span = F.array(F.struct(start.alias("start"), (start + F.size(t["body"])).alias("end")))
        learn = F.when(t["role"] == "assistant", F.concat(a["learn"], span)).otherwise(a["learn"])
        return F.struct((start + F.size(t["body"]) + 1).alias("at"), learn.alias("learn"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("learn"))
    ids = F.flatten(F.transform("turns", lambda t: F.concat(t["head"], t["body"], end)))
    return whole.select("conv_id", ids.alias("ids"), F.aggregate("turns", start, add)["learn"].alias("learn"))


READ = StructType([
    StructField("turns", ArrayType(StructType([StructField("role", StringType()), StructField("text", StringType())]))),
    StructField("learned", ArrayType(StringType())),
    StructField("string", StringType()),
])


def read_conversations(formatted: DataFrame, codec: Codec) -> DataFrame:
    """Read formatted conversations back: conv_id, ``turns`` as (role, text), ``learned``, the
    texts under the mask, and ``string``, the whole sequence with its markers spelled out."""
    strings = {i: marker for marker, i in IDS.items()}
    roles = {IDS[marker]: role for role, marker in START.items()}
    vocabulary = codec.vocabulary

    @F.arrow_udf(READ)
    def read(ids: pa.Array, learn: pa.Array) -> pa.Array:
        def text(part: np.ndarray) -> str:
            return vocabulary().decode_one(part).decode()

        out = []
        for row, spans in zip(ids, learn, strict=True):
            values, turns, whole, last, role = row.values.to_numpy(), [], [], 0, None
            for at in np.flatnonzero(values >= FIRST_ID).tolist():
                marker = int(values[at])
                if marker != IDS[END]:
                    role = roles.get(marker)
                else:
                    part = text(values[last:at])
                    whole.append(part)
                    if role is None:
                        role = part
                    else:
                        turns.append({"role": role, "text": part})
                whole.append(strings[marker])
                last = at + 1
            learned = [text(values[s["start"] : s["end"]]) for s in spans.as_py()]
            out.append({"turns": turns, "learned": learned, "string": "".join(whole)})
        return pa.array(out, to_arrow_type(READ))

    rows = formatted.select("conv_id", read("ids", "learn").alias("read"))
    plain = F.transform("read.turns", lambda t: F.struct(unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text")))
    return rows.select("conv_id", plain.alias("turns"), F.transform("read.learned", unescape).alias("learned"), "read.string")
