"""From raw messages to accepted searches.

The steps are narrow (row-local) column expressions, so Catalyst pipelines
them into one whole-stage-codegen span over the scan.  The only shuffle is
the de-duplication of re-delivered records; it runs after filtering and
decoding so that it moves the short query text and not the raw message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.config import DEFAULT, RankingConfig
from rankscope.functions import text
from rankscope.schemas import RECORD_KEY


def decode_lines(messages: DataFrame) -> DataFrame:
    """Message value as UTF-8 text with the record time; the key is dropped.

    Records without a value are left out.  Repeated records are kept; see
    :func:`extract_log_lines` for the de-duplicated form.
    """
    return messages.where(F.col("msg_value").isNotNull()).select(
        *RECORD_KEY,
        F.col("record_ts").alias("ts"),
        text.utf8_text(F.col("msg_value")).alias("line"),
    )


def dedupe_records(df: DataFrame) -> DataFrame:
    """One row per (topic, topic_partition, record_offset).

    Rows sharing those coordinates are re-deliveries of one record and carry
    equal values, so whole-row distinct keeps exactly one of them; it plans as
    a hash aggregate with map-side reduction on every column.
    """
    return df.distinct()


def extract_log_lines(messages: DataFrame) -> DataFrame:
    """Log lines of distinct records: topic coordinates, ``ts`` and ``line``."""
    return dedupe_records(decode_lines(messages))


def filter_searches(log: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Keep first-page query-action searches with field checking.

    ``config.match="token"`` matches whole parameter tokens; ``"substring"``
    is the literal form that also admits ``&start=11`` and ``data=query``.
    Applied to the raw line, before decoding.
    """
    return log.where(
        text.search_predicate(F.col("line"), config.match, config.tokens, config.substrings)
    )


def with_query(log: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Add ``query`` (null when rejected) and ``reason`` (null when accepted).

    The query is the line from the first marker, percent-decoded, prefixed
    with ``/`` and cut by the trailer length.  ``bad_escape``: a ``%`` not
    followed by two hex digits; ``too_short``: the decoded text is shorter
    than the trailer.
    """
    part = text.query_part(F.col("line"), config.marker)
    step = log.select(
        *log.columns,
        text.has_bad_escape(part).alias("_bad"),
        F.concat(F.lit("/"), text.percent_decode(part)).alias("_decoded"),
    )
    decoded = F.col("_decoded")
    reason = (
        F.when(F.col("_bad") | decoded.isNull(), F.lit("bad_escape"))
        .when(F.length(decoded) < config.trim, F.lit("too_short"))
    )
    query = F.when(reason.isNull(), text.drop_last(decoded, config.trim))
    # Emitting (reason, query) through a one-element inline stops Catalyst from
    # substituting the decoded text into later filters on reason or query, so
    # each line is URL-decoded once instead of once per reference.
    return step.select(
        *log.columns,
        F.inline(F.array(F.struct(reason.alias("reason"), query.alias("query")))),
    )


def extract_queries(log: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Accepted searches: topic coordinates, ``ts`` and the decoded ``query``."""
    return (
        with_query(log, config)
        .where(F.col("reason").isNull())
        .select(*RECORD_KEY, "ts", "query")
    )


def rejected_log_lines(log: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Kept search lines that cannot become a query, with the reason."""
    return (
        with_query(log, config)
        .where(F.col("reason").isNotNull())
        .select(*RECORD_KEY, "ts", "line", "reason")
    )


def search_messages(messages: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Messages whose value passes the search filter, as UTF-8 log lines.

    The filter reads the raw value bytes as text before invalid sequences are
    replaced.  Its tokens and delimiters are ASCII, and replacing invalid
    bytes never creates, removes or moves an ASCII character, so the result
    equals filtering the repaired lines - without repairing every line first.
    """
    raw = F.col("msg_value").cast("string")
    kept = messages.where(
        F.col("msg_value").isNotNull()
        & text.search_predicate(raw, config.match, config.tokens, config.substrings)
    )
    return decode_lines(kept)


def accepted_searches(messages: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Raw messages to one accepted search per distinct record.

    Equal to ``extract_queries(filter_searches(extract_log_lines(m)))``, but
    only the query part of a line is shuffled.  It is decoded afterwards, when
    the rows are spread evenly over the tasks.
    """
    return extract_queries(distinct_query_parts(messages, config), config)


def distinct_query_parts(messages: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Distinct records that pass the search filter, with ``line`` cut to what follows the marker."""
    part = text.query_part(F.col("line"), config.marker)
    return dedupe_records(search_messages(messages, config).withColumn("line", part))


def client_searches(messages: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Accepted searches (``ts``, ``query``) with ``client``, the address in the raw line; null when it has none."""
    client = F.nullif(F.split_part("line", F.lit(" "), F.lit(4)), F.lit(""))
    part = text.query_part(F.col("line"), config.marker)
    lines = dedupe_records(search_messages(messages, config).withColumns({"client": client, "line": part}))
    return with_query(lines, config).where(F.col("reason").isNull()).select(*RECORD_KEY, "ts", "query", "client")


def search_lines(messages: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Distinct records that pass the search filter, with query and reason; ``line`` begins at the marker."""
    return with_query(distinct_query_parts(messages, config), config)


def record_outcomes(messages: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """What happens to each distinct record: one ``outcome`` per record.

    ``null_value``, ``not_search`` (fails the filter), ``bad_escape``,
    ``too_short`` or ``accepted``.
    """
    raw = F.col("msg_value").cast("string")
    is_search = F.coalesce(
        text.search_predicate(raw, config.match, config.tokens, config.substrings), F.lit(False)
    )
    # Only search lines are repaired and decoded; the others keep a null line.
    line = F.when(is_search, text.utf8_text(F.col("msg_value")))
    checked = with_query(
        messages.select(
            *RECORD_KEY, "record_ts", F.col("msg_value").isNull().alias("is_null"),
            is_search.alias("is_search"), line.alias("line"),
        ),
        config,
    )
    outcome = (
        F.when(F.col("is_null"), F.lit("null_value"))
        .when(~F.col("is_search"), F.lit("not_search"))
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .otherwise(F.lit("accepted"))
    )
    return dedupe_records(checked.select(*RECORD_KEY, "record_ts", outcome.alias("outcome")))
