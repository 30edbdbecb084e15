"""Line-level validation of CSV files before training or scoring."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    col,
    element_at,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    size,
    sort_array,
    when,
    zip_with,
)

from tiercast.functions import csv_text
from tiercast.functions.values import column, name_sql
from tiercast.layout import ID_COLUMN, Layout
from tiercast.sources.csv_files import (
    CsvFiles,
    missing_header_columns,
    position_in_header,
)
from tiercast.storage.tables import collect_bounded, overwrite_table

LINE_KEY = ("file_name", "line_no")
IS_ACCEPTED = "status = 'accepted'"
IS_QUARANTINED = "status = 'quarantined'"
MAX_LABELS = 100_000

_VALIDATION_COLUMNS = ("status", "reason", "column_name", "line")
_SCORING_METADATA_COLUMNS = ("has_columns", "has_id", ID_COLUMN)


@dataclass(frozen=True)
class ValidationResult:
    """Persisted validation output: all ``lines`` from ``validate_*_lines`` and a ``report`` with one row per file."""

    lines: DataFrame
    report: DataFrame

    def accepted(self) -> DataFrame:
        return self.lines.filter(IS_ACCEPTED).drop(*_VALIDATION_COLUMNS)

    def quarantined(self) -> DataFrame:
        return self.lines.filter(IS_QUARANTINED).select(
            *LINE_KEY, "reason", "column_name", "line"
        )


def validate_training_lines(files: CsvFiles, layout: Layout) -> DataFrame:
    """Return every data line with its typed values and a ``status`` of 'accepted' or 'quarantined'.

    A quarantined line keeps its raw text and gets the first ``reason`` that applies: 'malformed', 'not_a_number',
    'missing_value' or 'bad_class'. Its ``column_name`` is the first layout column with that error.
    """
    lines = files.texts(layout.columns)
    if layout.has_number_classes:
        validated = _validate_lines(
            _parse_numeric_fields(lines),
            layout.columns,
            ~layout.allows(element_at("numbers", -1)),
        )
        return validated.withColumn(
            layout.target, when(expr(IS_ACCEPTED), column(layout.target).cast("bigint"))
        )
    # Labels can be arbitrary strings, so use 0 as a placeholder for the label in the numeric array.
    label = csv_text.to_text(element_at("texts", -1))
    features = csv_text.to_numbers(F.slice("texts", 1, len(layout.features)))
    lines = lines.withColumns(
        {
            "numbers": array_append(features, when(label.isNotNull(), 0.0)),
            "_label": label,
        }
    )
    validated = _validate_lines(
        lines, layout.columns, ~layout.allows(col("_label")), ["_label"]
    )
    return validated.withColumn(
        layout.target, when(expr(IS_ACCEPTED), col("_label"))
    ).drop("_label")


def infer_classes(
    files: CsvFiles, layout: Layout, text_labels: bool = False
) -> tuple[int, ...] | tuple[str, ...]:
    """Return the sorted labels that occur in at least two otherwise valid lines, the minimum needed for a split.

    If all of them are whole numbers they are parsed as integers, so ``3.0`` equals ``3``. Otherwise, or with
    ``text_labels``, they are treated as strings and compared exactly.
    """
    grouped_by_label = validate_training_lines(
        files, replace(layout, classes=())
    ).groupBy(column(layout.target).alias("text"))
    label_counts = grouped_by_label.count().withColumn(
        "number", csv_text.to_number(col("text"))
    )
    text_counts, numeric_counts = Counter(), Counter()
    for text, n_lines, number in collect_bounded(
        label_counts, MAX_LABELS, f"labels in {layout.target}"
    ):
        if text is not None:
            text_counts[text] += n_lines
            is_integer = (
                number is not None and number.is_integer() and abs(number) < 2**53
            )
            numeric_counts[int(number) if is_integer else text] += n_lines
    numeric_classes, text_classes = (
        [label for label, n_lines in counts.items() if n_lines > 1]
        for counts in (numeric_counts, text_counts)
    )
    return tuple(
        sorted(
            text_classes
            if text_labels or any(isinstance(label, str) for label in numeric_classes)
            else numeric_classes
        )
    )


def validate_scoring_lines(files: CsvFiles, features: Sequence[str]) -> DataFrame:
    """Validate lines like ``validate_training_lines``, but without a target column.

    Adds each line's ``id`` and the ``has_columns`` and ``has_id`` flags derived from its file's header.
    """
    header_metadata = {
        "has_columns": size(array_except(lit(list(features)), "header")) == 0,
        "id_at": position_in_header(lit(ID_COLUMN)),
    }
    lines_with_id = files.texts(features, header_metadata).withColumns(
        {
            "has_id": expr("id_at >= 0"),
            ID_COLUMN: csv_text.to_whole_number(get("fields", "id_at")),
        }
    )
    return _validate_lines(
        _parse_numeric_fields(lines_with_id),
        features,
        lit(False),
        _SCORING_METADATA_COLUMNS,
    )


def validate_training_files(
    files: CsvFiles, layout: Layout, folder: str
) -> ValidationResult:
    return write_validation_results(
        files, validate_training_lines(files, layout), layout.columns, folder
    )


def validate_scoring_files(
    files: CsvFiles, features: Sequence[str], folder: str
) -> ValidationResult:
    return write_validation_results(
        files, validate_scoring_lines(files, features), features, folder
    )


def write_validation_results(
    files: CsvFiles, validated: DataFrame, required_columns: Sequence[str], folder: str
) -> ValidationResult:
    """Write ``lines/status=accepted``, ``lines/status=quarantined`` and ``report``, parsing each line once.

    Writing the report fails unless the row counts of the two partitions add up to each file's data line count.
    """
    lines = overwrite_table(validated, f"{folder}/lines", partition_by=["status"])
    counts = lines.groupBy("file_name").agg(
        expr("count_if(reason = 'malformed') AS n_malformed"),
        expr("count_if(reason != 'malformed') AS n_bad_values"),
        expr("count_if(reason IS NULL) AS n_good"),
    )
    reconciled_line_count = expr(
        "if(n_lines = n_malformed + n_bad_values + n_good, n_lines, "
        "raise_error('The stored lines do not add up to the data lines of ' || file_name))"
    )
    report = (
        files.headers.join(counts, "file_name", "left")
        .fillna(0, counts.columns[1:])
        .select(
            "file_name",
            missing_header_columns(lit(list(required_columns))).alias(
                "missing_columns"
            ),
            reconciled_line_count.alias("n_lines"),
            *counts.columns[1:],
            expr("n_lines > 0 AND n_lines = n_good AS passed"),
        )
    )
    return ValidationResult(lines, overwrite_table(report, f"{folder}/report"))


def compare_headers_to_features(
    files: CsvFiles, features_by_artifact: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the missing features and ignored columns for each file and ``artifact``."""
    features = array(
        *(lit(list(names)) for names in features_by_artifact.values())
    ).cast("array<array<string>>")
    artifacts = map_from_arrays(
        lit(list(features_by_artifact)).cast("array<string>"), features
    )
    ignored_columns = array_except("header", array_append("features", ID_COLUMN))
    return files.headers.select(
        "*", explode(artifacts).alias("artifact", "features")
    ).select(
        "file_name",
        "artifact",
        expr("size(array_except(features, header)) = 0 AS scorable"),
        missing_header_columns(col("features")).alias("missing_columns"),
        array_join(sort_array(ignored_columns), ",").alias("ignored_columns"),
        "n_lines",
    )


def _parse_numeric_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("numbers", csv_text.to_numbers(col("texts")))


def _validate_lines(
    lines: DataFrame,
    required_columns: Sequence[str],
    is_invalid_class: Column,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    if conflicts := sorted(
        {*LINE_KEY, *_VALIDATION_COLUMNS, *passthrough_columns}
        & {name.lower() for name in required_columns}
    ):
        raise ValueError(
            f"These column names are reserved for validation: {', '.join(conflicts)}"
        )

    def is_non_numeric(text: Column, number: Column) -> Column:
        return number.isNull() & ~csv_text.is_missing(text)

    first_non_numeric_pos = array_position(
        zip_with("texts", "numbers", is_non_numeric), True
    )
    first_null_pos = expr(
        "array_position(transform(numbers, number -> number IS NULL), true)"
    )
    with_error_positions = lines.withColumn("first_gap", first_null_pos)
    with_error_positions = with_error_positions.withColumn(
        "first_text", when(expr("first_gap > 0"), first_non_numeric_pos)
    )
    validation_error = (
        when(col("malformed"), expr("struct('malformed' AS reason, 0L AS at)"))
        .when(
            expr("first_text > 0"),
            expr("struct('not_a_number' AS reason, first_text AS at)"),
        )
        .when(
            expr("first_gap > 0"),
            expr("struct('missing_value' AS reason, first_gap AS at)"),
        )
        .when(
            is_invalid_class,
            expr(f"struct('bad_class' AS reason, {len(required_columns)}L AS at)"),
        )
    )
    return with_error_positions.withColumn("fault", validation_error).select(
        *LINE_KEY,
        expr("if(fault IS NULL, 'accepted', 'quarantined') AS status"),
        "fault.reason",
        get(lit(list(required_columns)), expr("int(fault.at) - 1")).alias(
            "column_name"
        ),
        expr("if(fault IS NULL, NULL, line) AS line"),
        *passthrough_columns,
        *(
            expr(f"numbers[{index}] AS {name_sql(name)}")
            for index, name in enumerate(required_columns)
        ),
    )
