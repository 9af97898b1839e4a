"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix at two random places and written with the middle
last, each part behind its marker. One regular expression per row does the cut: it counts out
the characters of prefix and middle with possessive quantifiers, so it never backtracks, and a
replacement puts the three groups in their new order. All of it runs inside Spark's own
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Characters that are counted as one match, so that counting a long text needs little memory.
_BLOCK = 1024
#: Pattern and replacement that rebuild the text, by form.
_RESTORE = {"psm": (f"(?s)^{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*+)\\z", "$1$3$2"),
            "spm": (f"(?s)^{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*+)\\z", "$2$3$1")}


def _draw(k: int) -> Column:
    """The k-th number from 0 to 2^32 - 1 of a row's hash."""
    return F.conv(F.substring("fim.drawn", 8 * k + 1, 8), 16, 10).cast("long")


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``documents`` (doc_id, text) with a column ``fim``: form, n, prefix_chars, middle_chars and output.

    ``n`` counts code points. The form is ``plain`` for ``plain_percent`` of the rows, and for all
    texts that are null, empty or hold a marker: their output is the text itself (null: empty) and
    the two lengths are null. Of the others, ``suffix_first_percent`` put the suffix before the
    prefix (``spm``), the rest keep it behind (``psm``). All draws come from the SHA-256 of seed and
    doc_id, so rows with equal doc_id (a null one counts as empty) are cut by the same numbers. An
    own column named ``fim`` is replaced; all others stay.
    """
    text = F.coalesce("text", F.lit(""))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    blocks = F.regexp_count(text, F.lit(f"(?s).{{{_BLOCK}}}+"))
    rows = documents.withColumn("fim", F.struct(text.alias("text"), blocks.alias("blocks"), drawn.alias("drawn")))
    rest = F.substring(F.col("fim.text"), F.col("fim.blocks") * _BLOCK + 1, F.lit(_BLOCK))
    n = F.col("fim.blocks").cast("long") * _BLOCK + F.regexp_count(rest, F.lit("(?s)."))
    rows = rows.withColumn("fim", F.struct("fim.text", "fim.drawn", n.alias("n")))
    marked = F.col("fim.text").contains(PREFIX) | F.col("fim.text").contains(SUFFIX) | F.col("fim.text").contains(MIDDLE)
    form = (F.when((F.col("fim.n") == 0) | marked | (_draw(2) % 100 >= 100 - plain_percent), "plain")
            .when(_draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    cuts = [_draw(k) % (F.col("fim.n") + 1) for k in (0, 1)]
    rows = rows.withColumn("fim", F.struct("fim.text", "fim.n", form.alias("form"), F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b")))
    a, middle = F.col("fim.a"), F.col("fim.b") - F.col("fim.a")
    pattern = F.concat(F.lit("(?s)^(.{"), a, F.lit("}+)(.{"), middle, F.lit("}+)(.*+)\\z"))
    order = (F.when(F.col("fim.form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"))
    cut = F.col("fim.form") != "plain"
    return rows.withColumn("fim", F.struct(
        "fim.form", "fim.n", F.when(cut, a).alias("prefix_chars"), F.when(cut, middle).alias("middle_chars"),
        F.when(cut, F.regexp_replace(F.col("fim.text"), pattern, order)).otherwise(F.col("fim.text")).alias("output")))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its output and form alone."""
    text = output
    for name, (pattern, order) in _RESTORE.items():
        text = F.when(form == name, F.regexp_replace(output, pattern, order)).otherwise(text)
    return text


def rearranged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Form, lengths and checksums of every document after rearranging, and of the text rebuilt from that."""
    rows = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).select("doc_id", "fim.*")
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
