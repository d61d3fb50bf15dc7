"""Deduplicate runs of lines by winnowing (Schleimer, Wilkerson and Aiken, 2003), in pure Spark SQL.

A gram is an n-gram of consecutive lines. The fingerprint of a run of `min_lines` lines is its gram with the lowest
hash. Identical runs select identical fingerprints, so every duplicate shares a fingerprint. Only shared fingerprints
are extended to full runs, and each run is compared only with its earliest occurrence.

A line can be an entire paragraph, so a run with fewer lines also qualifies if it has at least `min_words` words.
Winnowing could miss such a run, so it always gets its own fingerprint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, count, expr, inline, size, struct, when

from kerbline.functions import prevent_filter_pushdown, quoted
from kerbline.llm.frames import (
    total_span_length,
    merge_spans,
    empty_spans,
    deduplicate_by_id,
    select_texts,
    join_results,
)
from kerbline.llm.words import WHITESPACE_WORD_PATTERN
from kerbline.operators.joins import skew_join
from kerbline.operators.staging import materialize, stores_result


def dedup_lines(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_lines: int = 3,
    min_words: int = 51,
    gram_lines: int = 2,
) -> DataFrame:
    """Remove long runs of lines that also occur in a document with a lower id or earlier in the same document.

    A run is long if it has at least `min_lines` lines or at least `min_words` words, even on a single line.
    Words are separated by ASCII whitespace. Shorter runs can repeat by chance and are kept.

    Rewrites the text and adds `removed_lines` (spans of 0-based line numbers, end exclusive) and `n_removed_lines`.
    Duplicates are detected on the original input, so the first occurrence is kept unless it overlaps a later one.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. Blank lines neither
    count towards a run nor break it, and are removed only inside a removed run. Null and empty texts are unchanged,
    fully removed texts become empty, and texts are never truncated. Empty input produces empty output. See
    `kerbline.llm.frames` for how null or duplicate ids and column name conflicts are handled.
    """
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must lie between 1 and min_lines")
    if min_words < 1:
        raise ValueError("min_words must be positive")
    docs = deduplicate_by_id(docs, id_col)
    duplicate_runs_df = _find_duplicate_runs(
        select_texts(docs, id_col, text_col), min_lines, min_words, gram_lines
    )
    annotated_df = join_results(
        docs, id_col, duplicate_runs_df, removed_lines=empty_spans()
    )
    deduped_text = expr(_remove_spans_sql(quoted(text_col), "removed_lines"))
    return annotated_df.withColumns(
        {text_col: deduped_text, "n_removed_lines": total_span_length("removed_lines")}
    )


@stores_result
def _find_duplicate_runs(
    texts: DataFrame, min_lines: int, min_words: int, gram_lines: int
) -> DataFrame:
    fingerprints_df = materialize(
        _winnow_fingerprints(texts, min_lines, min_words, gram_lines)
    )
    shared_fingerprints_df = materialize(
        fingerprints_df.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    runs_df = materialize(
        _extend_to_runs(
            skew_join(
                fingerprints_df,
                shared_fingerprints_df,
                ["fingerprint"],
                left_id=["id", "lead"],
            ),
            min_lines,
        )
    )

    join_keys = ["fingerprint", "extension"]
    occurrences_df = runs_df.groupBy(*join_keys).agg(
        F.min(struct("id", "start")).alias("earliest"), count("*").alias("count")
    )
    earliest_df = materialize(occurrences_df.filter("count > 1").drop("count"))
    duplicates_df = skew_join(
        runs_df, earliest_df, join_keys, left_id=["id", "start"]
    ).filter("struct(id, start) != earliest")
    return merge_spans(duplicates_df, "removed_lines")


def _winnow_fingerprints(
    texts: DataFrame, min_lines: int, min_words: int, gram_lines: int
) -> DataFrame:
    """Return each `fingerprint` with the lines a run could cover (`around`) and how many precede it (`lead`)."""
    grams_per_run = min_lines - gram_lines + 1
    lines_sql = rf"""
        filter(
            transform(split(text, '\n'), (line, number) -> struct(
                number, xxhash64(btrim(line, ' \t\r')) AS hash, regexp_count(line, r'{WHITESPACE_WORD_PATTERN}') AS words)),
            line -> line.hash != xxhash64(''))"""
    grams_sql = f"""
        transform(
            sequence(1, size(lines) - {gram_lines - 1}),
            place -> struct(xxhash64(slice(lines, place, {gram_lines}).hash) AS fingerprint, place))"""
    min_positions_sql = f"""
        array_distinct(transform(
            sequence(1, size(grams) - {grams_per_run - 1}),
            place -> array_min(slice(grams, place, {grams_per_run})).place))"""
    lead_sql = f"least(place - 1, {grams_per_run - 1})"
    fingerprints_sql = f"""
        transform({min_positions_sql}, place -> struct(
            element_at(grams, place).fingerprint AS fingerprint,
            {lead_sql} AS lead,
            slice(lines, place - {lead_sql}, {lead_sql} + {min_lines}) AS around))"""
    has_min_lines = size("lines") >= min_lines
    fingerprints = when(has_min_lines, expr(fingerprints_sql)).otherwise(array())
    return (
        texts.select("id", prevent_filter_pushdown(expr(lines_sql)).alias("lines"))
        .withColumn(
            "grams", prevent_filter_pushdown(when(has_min_lines, expr(grams_sql)))
        )
        .select(
            "id",
            inline(
                concat(
                    fingerprints, expr(_word_threshold_runs_sql(min_lines, min_words))
                )
            ),
        )
    )


def _word_threshold_runs_sql(min_lines: int, min_words: int) -> str:
    """Build SQL to fingerprint runs that qualify only by word count. Hashing in the size keeps them distinct from grams."""
    runs_sql = f"""
        flatten(transform(lines, (line, above) -> transform(
            sequence(0, least({min_lines - 1}, size(lines) - above)), width -> slice(lines, above + 1, width))))"""
    return f"""
        transform(
            filter({runs_sql}, run -> aggregate(run.words, 0, (total, words) -> total + words) >= {min_words}),
            run -> struct(xxhash64(size(run), run.hash) AS fingerprint, 0 AS lead, run AS around))"""


def _extend_to_runs(fingerprints_df: DataFrame, min_lines: int) -> DataFrame:
    """Expand each fingerprint into every run of `min_lines` lines that contains it.

    A fingerprint with fewer lines in `around` is already a complete run.
    """
    run_starts_sql = f"sequence(1, greatest(size(around) - {min_lines - 1}, 1))"
    runs_sql = f"transform({run_starts_sql}, top -> slice(around, top, {min_lines}))"
    return fingerprints_df.selectExpr(
        "id", "fingerprint", "lead", f"posexplode({runs_sql}) AS (skipped, run)"
    ).selectExpr(
        "fingerprint",
        "xxhash64(lead - skipped, run.hash) AS extension",
        "id",
        "run[0].number AS start",
        "element_at(run, -1).number + 1 AS end",
    )


def _remove_spans_sql(text_sql: str, spans_sql: str) -> str:
    """Build SQL that removes the given line spans from a text. The outer `transform` ensures it is split only once."""
    gap_start_sql = f"zeroifnull(get({spans_sql}, gap - 1).end)"
    gap_end_sql = f"coalesce(get({spans_sql}, gap).start, size(lines))"
    gaps_sql = f"transform(sequence(0, size({spans_sql})), gap -> slice(lines, {gap_start_sql} + 1, {gap_end_sql} - {gap_start_sql}))"
    remaining_text_sql = rf"transform(array(split({text_sql}, '\n')), lines -> array_join(flatten({gaps_sql}), '\n'))[0]"
    return f"IF(size({spans_sql}) > 0, {remaining_text_sql}, {text_sql})"
