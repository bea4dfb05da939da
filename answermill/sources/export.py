"""Read and write TSV files for exchanging tables with other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from answermill.functions.text import quote_identifier, text_columns
from answermill.sources.versions import VersionedTable

# Quoted line breaks make a file unsplittable, so cap the number of rows per file.
MAX_ROWS_PER_FILE = 2_000_000


def write_tsv(df: DataFrame, folder: str, mode: str = "overwrite") -> str:
    """Export a DataFrame as headerless UTF-8 TSV and return the output folder.

    Nulls are written as empty fields. A field is quoted only if it contains a tab, CR, LF or double
    quote. Overwrite mode creates a new version of the export; append mode adds to the current one.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, not {mode!r}")
    export_table = VersionedTable(df.sparkSession, folder)
    current_version = export_table.current() if mode == "append" else None
    if (
        current_version
        and current_version.schema.simpleString() != df.schema.simpleString()
    ):
        raise ValueError(f"the export in {folder} has other columns than the table")
    version = current_version or export_table.next_version(df.schema)
    writer = _format_tsv_lines(df).write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
    writer.mode("append" if current_version else "errorifexists").text(
        version.folder, lineSep="\n"
    )
    return (current_version or version.commit()).folder


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    header: bool = False,
    quoted: bool = True,
) -> DataFrame:
    """Read TSV files, mapping fields to the schema by position and failing on malformed rows.

    With `quoted=False`, quotes are treated as literal characters and large files are splittable.
    """
    return spark.read.csv(
        path,
        schema,
        sep="\t",
        header=header,
        quote='"' if quoted else "",
        escape='"',
        multiLine=quoted,
        lineSep="\n" if quoted else None,
        mode="FAILFAST",
    )


def _format_tsv_lines(df: DataFrame) -> DataFrame:
    string_columns = set(text_columns(df))
    fields = []
    for name in df.columns:
        field = F.col(quote_identifier(name)).cast("string")
        if name in string_columns:
            quote = F.lit('"')
            quoted_field = F.concat(quote, F.replace(field, quote, F.lit('""')), quote)
            field = F.when(field.rlike(r'[\t\r\n"]'), quoted_field).otherwise(field)
        fields.append(F.coalesce(field, F.lit("")))
    lines_df = df.select(F.concat_ws("\t", *fields).alias("line"))
    # Readers skip empty lines, which would drop the null rows of a single-column table.
    return lines_df.replace("", '""') if len(fields) == 1 else lines_df
