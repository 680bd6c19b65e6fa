"""Split CSV files of any size into records, using multiple tasks per file.

A quoted field may contain line breaks, so whether a line ends a record depends on all preceding
lines. However, a line can only set, toggle or preserve the quote state. These transitions compose,
so they are computed with a prefix scan, first within each file block and then across blocks.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

# Identifies the file split that a single task reads.
BLOCK_KEY = ["file", "block"]

# A quote opens a quoted field only at the start of the field; inside it, a doubled quote is an escape.
_INSIDE_QUOTES_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_ENDS_INSIDE_QUOTES_PATTERN = (
    rf'\A(?:(?:"{_INSIDE_QUOTES_PATTERN}"|(?!"))[^,]*+,)*+"{_INSIDE_QUOTES_PATTERN}\z'
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``text`` of each record at ``path``, with its starting `BLOCK_KEY` and ``line_no``.

    Records end in LF or CRLF. Empty lines and a leading byte-order mark are skipped.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("text"),
    )
    parts = _merge_record_parts(_with_quote_states(lines), BLOCK_KEY)
    # Only records that span a block boundary need to be merged at the file level.
    is_complete = F.col("begins") & F.col("ends")
    records = parts.filter(is_complete).unionByName(
        _merge_record_parts(parts.filter(~is_complete), ["file"])
    )
    text = F.col("text")
    stripped_text = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return records.select(*BLOCK_KEY, "line_no", stripped_text.alias("text")).filter(
        text != ""
    )


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Add ``begins`` and ``ends`` flags that mark the first and last line of each record."""
    ends_open_if_closed = F.col("text").rlike(_ENDS_INSIDE_QUOTES_PATTERN)
    ends_open_if_open = F.concat(F.lit('"'), "text").rlike(_ENDS_INSIDE_QUOTES_PATTERN)
    transitions = {
        "settles": F.when(
            ends_open_if_closed == ends_open_if_open, ends_open_if_closed.cast("long")
        ),
        "flips": (ends_open_if_closed & ~ends_open_if_open).cast("long"),
    }
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("line_no")
    file_window = Window.partitionBy("file").orderBy("block")
    cumulative = _compose_transitions(lines.withColumns(transitions), block_window)
    last_values = (F.max_by(name, "line_no").alias(name) for name in transitions)
    block_totals = cumulative.groupBy(*BLOCK_KEY).agg(*last_values)
    entry_state = (
        F.lag(_next_quote_state(F.lit(0)), default=0)
        .over(file_window)
        .alias("entering")
    )
    states = cumulative.join(
        _compose_transitions(block_totals, file_window).select(*BLOCK_KEY, entry_state),
        BLOCK_KEY,
    )
    state_after = _next_quote_state(F.col("entering"))
    state_before = F.coalesce(F.lag(state_after).over(block_window), "entering")
    return states.withColumns({"begins": state_before == 0, "ends": state_after == 0})


def _compose_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's transition with the cumulative transition up to and including that row."""
    flips = F.sum("flips").over(window)
    last_set_offset = F.last(F.col("settles") - F.col("flips"), ignorenulls=True).over(
        window
    )
    return transitions.withColumn("flips", flips).withColumn(
        "settles", last_set_offset + F.col("flips")
    )


def _next_quote_state(state_before: Column) -> Column:
    """Return 1 if a quote is open after applying the row's transition, otherwise 0."""
    return F.coalesce("settles", state_before + F.col("flips")) % 2


def _merge_record_parts(parts: DataFrame, partition_keys: list[str]) -> DataFrame:
    """Concatenate the consecutive parts of each record within each ``partition_keys`` group."""
    window = Window.partitionBy(*partition_keys).orderBy("block", "line_no")
    part = F.struct("block", "line_no", "text", "begins", "ends")
    first = F.element_at("parts", 1)
    last = F.element_at("parts", -1)
    return (
        parts.withColumn("record_no", F.count_if("begins").over(window))
        .groupBy(*partition_keys, "record_no")
        .agg(F.sort_array(F.collect_list(part)).alias("parts"))
        .select(
            "file",
            *(first[name].alias(name) for name in ("block", "line_no", "begins")),
            last["ends"].alias("ends"),
            F.array_join("parts.text", "\n").alias("text"),
        )
    )
