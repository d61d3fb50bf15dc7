"""Rule-based data quality checks that run on raw accident reports before loading."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    lit,
    sort_array,
    when,
)

from kerbline.fields import LABEL_COLUMNS, LIGHT_INJURIES, SEVERE_INJURIES
from kerbline.functions import prevent_filter_pushdown
from kerbline.functions.text import known_label
from kerbline.functions.times import parse_timestamp
from kerbline.operators.staging import repartition_if_small
from kerbline.plans.etl.inputs import read_inputs
from kerbline.plans.warehouse.model import LABEL_DIMENSIONS
from kerbline.sources import files
from kerbline.sources.tables import literal_table, write_table

# A higher number of road users in one accident is treated as a placeholder or a data entry error.
MAX_UNITS = 50

# The load is blocked if more than this fraction of reports violates any single rule.
DEFAULT_MAX_SHARE = 0.2


class ValidationError(ValueError):
    """Raised when too many reports violate a validation rule."""


def accident_validation_rules() -> dict[str, Column]:
    """Return the validation predicates by rule name. They expect a parsed `crash_time` and cleaned labels.

    As with a SQL CHECK constraint, only false is a violation; null means that the rule does not apply.
    """
    labels = [dimension.attributes[0] for dimension in LABEL_DIMENSIONS]
    return {
        "date_is_real": isnotnull("crash_time"),
        "hour_in_range": expr("(crash_hour BETWEEN 0 AND 23) IS TRUE"),
        "weekday_in_range": expr("(crash_day_of_week BETWEEN 1 AND 7) IS TRUE"),
        "hour_fits_date": expr("crash_hour = hour(crash_time)"),
        "weekday_fits_date": expr("crash_day_of_week = dayofweek(crash_time)"),
        "units_plausible": expr(f"(num_units BETWEEN 1 AND {MAX_UNITS}) IS TRUE"),
        "labels_filled": expr(
            " AND ".join(f"{label.name} IS NOT NULL" for label in labels)
        ),
        "labels_fit": expr(
            " AND ".join(
                f"char_length({label.name}) <= {label.max_length}" for label in labels
            )
        ),
        "injury_on_scale": col("most_severe_injury").isin(
            *LIGHT_INJURIES, *SEVERE_INJURIES
        ),
    }


def find_rule_violations(
    accidents: DataFrame, keep_columns: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return one row per report and violated rule, with `keep_columns` and `rule`. All rules run in a single scan."""
    cleaned = accidents.withColumns({name: known_label(name) for name in LABEL_COLUMNS})
    parsed = cleaned.withColumn(
        "crash_time", prevent_filter_pushdown(parse_timestamp("crash_date"))
    )
    violated_rules = array(
        *(
            when(~predicate, name)
            for name, predicate in accident_validation_rules().items()
        )
    )
    return parsed.select(*keep_columns, explode(violated_rules).alias("rule")).filter(
        "rule IS NOT NULL"
    )


def find_blocking_rules(
    accidents: DataFrame, max_share: float, group_column: str
) -> DataFrame:
    """Return each group that fails validation, with the sorted `rules` violated by over `max_share` of its reports."""
    violation_counts = (
        find_rule_violations(accidents, [group_column])
        .groupBy(group_column, "rule")
        .count()
    )
    with_totals = violation_counts.join(
        accidents.groupBy(group_column).agg(F.count("*").alias("reports")), group_column
    )
    blocking_rules = with_totals.filter(col("count") / col("reports") > max_share)
    return blocking_rules.groupBy(group_column).agg(
        sort_array(collect_list("rule")).alias("rules")
    )


def require_valid(accidents: DataFrame, max_share: float | None) -> None:
    """Raise ValidationError if over `max_share` of the raw reports violate any single rule. None skips validation."""
    if max_share is None:
        return
    if failure := find_blocking_rules(
        repartition_if_small(accidents, "seq").withColumn("load", lit(0)),
        max_share,
        "load",
    ).first():
        raise ValidationError(
            f"over {max_share:.1%} of the reports break {', '.join(failure.rules)}"
        )


def validate_accidents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_share: float = DEFAULT_MAX_SHARE,
) -> DataFrame:
    """Check every accident report against the validation rules and count the violations per rule.

    Writes the `seq` and `rule` of each violation to `violations` so that the reports can be corrected. Returns one
    row per `rule` with the number of `violations`, their `share` of all reports, the `first_seq` among them, and
    `blocks`, which is true if a load with the same `max_share` would abort before writing anything.
    """
    (accidents,) = read_inputs(spark, data_dir, "accidents")
    path = files.join(files.resolve_output_folder(spark, output), "violations")
    violations = write_table(
        find_rule_violations(repartition_if_small(accidents, "seq")), path
    )
    rule_counts = violations.groupBy("rule").agg(F.count("*"), F.min("seq")).collect()
    stats_by_rule = dict.fromkeys(accident_validation_rules(), (0, None)) | {
        rule: (count, first_seq) for rule, count, first_seq in rule_counts
    }

    report_count = max(accidents.count(), 1)
    rows = [
        (rule, n, n / report_count, first_seq, n / report_count > max_share)
        for rule, (n, first_seq) in stats_by_rule.items()
    ]
    return literal_table(
        spark,
        rows,
        "rule string, violations bigint, share double, first_seq bigint, blocks boolean",
    )
