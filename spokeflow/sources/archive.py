"""Raw feeds archived as a table of lines (`file_path`, `line_no`, `line_text`)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_LABEL_LENGTH = 80


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Filter out each file's header line and any blank lines."""
    return lines.filter("line_no != 1 AND trim(line_text) != ''")


def restore_files(
    lines: DataFrame, path: str, columns: Sequence[str], lines_per_part: int = 200_000
) -> None:
    """Write archived lines in order as CSV files under `path/folder=.../file=.../part=.../`.

    Large files are split into parts to spread the write across tasks. Each part starts with a
    header of `columns`. Archived paths are used only as partition values and cannot escape `path`.
    """

    def partition_value_sql(expr: str) -> str:
        return f"right(url_encode(replace({expr}, '/', '-')), {_MAX_LABEL_LENGTH})"

    lines_with_part = lines.withColumn("part", F.expr(f"line_no div {lines_per_part}"))
    headers = lines_with_part.select("file_path", "part").distinct()
    headers = headers.withColumn("line_text", F.lit(",".join(columns)))
    file_name_sql = "substring_index(file_path, '/', -1)"
    parent_dir_sql = f"left(file_path, length(file_path) - length({file_name_sql}) - 1)"
    partition_cols = ["folder", "file", "part"]
    sorted_lines = (
        lines_with_part.filter("line_no != 1")
        .unionByName(headers, allowMissingColumns=True)
        .repartition("file_path", "part")
        .selectExpr(
            f"{partition_value_sql(parent_dir_sql)} AS folder",
            f"{partition_value_sql(file_name_sql)} AS file",
            # Sanitised paths can collide, so add a path hash to keep their output files separate.
            "concat(part, '-', hex(xxhash64(file_path))) AS part",
            "line_no",
            "line_text",
        )
        .sortWithinPartitions(*partition_cols, F.asc_nulls_first("line_no"))
    )
    sorted_lines.drop("line_no").write.partitionBy(*partition_cols).text(path)
