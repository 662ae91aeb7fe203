"""A folder of text files in mixed encodings, read as one table of lines.

Each file's first bytes choose its charset: ``EF BB BF`` UTF-8, ``FF FE`` UTF-16LE, ``FE FF``
UTF-16BE, each with the mark removed; a file without a byte-order mark is read in the
``fallback`` charset (GBK by default). Files are read in parallel, one task per file, and
split into numbered lines; line breaks are ``\\n`` or ``\\r\\n``.

A file is held whole in one task while it is decoded, so this reader suits folders of many
moderately sized files; very large files of a known encoding are better read with
``spark.read.option("encoding", ...).text``, which splits them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STANDARD_CHARSETS = {"UTF-8", "UTF-16", "UTF-16LE", "UTF-16BE", "UTF-32", "US-ASCII", "ISO-8859-1"}


def scan_mixed_encoding(spark: SparkSession, folder: str, fallback: str = "GBK", glob: str | None = None) -> DataFrame:
    """``(path, line_no, value)`` for every line of every file in ``folder``.

    Charsets outside Java's standard set (such as GBK) need
    ``spark.sql.legacy.javaCharsets``; it is switched on for the session when ``fallback``
    is one of them.
    """
    if fallback.upper() not in STANDARD_CHARSETS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(folder).select("path", "content")
    head3 = F.hex(F.substring("content", 1, 3))
    head2 = F.substring(head3, 1, 4)
    after = {n: F.expr(f"substring(content, {n})") for n in (3, 4)}
    text = (F.when(head3 == "EFBBBF", F.decode(after[4], "UTF-8"))
            .when(head2 == "FFFE", F.decode(after[3], "UTF-16LE"))
            .when(head2 == "FEFF", F.decode(after[3], "UTF-16BE"))
            .otherwise(F.decode("content", fallback)))
    parts = F.split(text, "\r?\n", -1)
    # A final line break ends the last line; it does not start an empty one.
    trimmed = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return (files.select("path", F.posexplode(trimmed).alias("pos", "value"))
            .select("path", (F.col("pos") + 1).alias("line_no"), "value"))
