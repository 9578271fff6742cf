"""CSV readers and writers for the product and warehouse lists, and for workbook sheets exported as CSV folders."""

from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stockflow import folders, schemas
from stockflow.functions.text import parse_decimal
from stockflow.operators.keys import create_empty_df, union_by_name

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_SHEET_COLUMN = "sheet_name"
_SHEET_PREFIX = "sheet-"


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header to a new folder. Fails if the path already exists."""
    df.write.options(**CSV_OPTIONS).csv(
        path, header=True, timestampFormat=_TIMESTAMP_FORMAT
    )


def write_product_file(products_df: DataFrame, path: str) -> None:
    """Write (stock_code, description, unit_price) as the file that starts the product dimension.

    That file has one record per line, so a line break within a value is written as a blank.
    """
    single_line_columns = [
        F.regexp_replace(name, r"[\r\n]+", " ")
        for name in ("stock_code", "description")
    ]
    write_csv(
        products_df.select(*single_line_columns, "unit_price").toDF(
            *schemas.PRODUCT_FILE.names
        ),
        path,
    )


def read_product_file(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse a product file or a folder of product files; see `parse_product_lines`."""
    lines_df = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line_text"),
    )
    return parse_product_lines(lines_df)


def parse_product_lines(lines_df: DataFrame) -> DataFrame:
    """Turn (line_no, line_text) into (line_no, product_id, product_description, unit_price).

    Headers and blank lines are skipped. Each line is parsed on its own, so broken quoting cannot
    swallow the next record. Empty and missing fields are null, as is a price that is no number.
    """
    line = F.col("line_text")
    is_record = line.rlike(r"\S") & (line != ",".join(schemas.PRODUCT_FILE.names))
    parsed_df = lines_df.where(is_record).select(
        "line_no",
        F.from_csv(line, schemas.PRODUCT_FILE.toDDL(), CSV_OPTIONS).alias("record"),
    )
    return parsed_df.select(
        "line_no",
        _null_if_empty(F.col("record.StockCode")).alias("product_id"),
        _null_if_empty(F.col("record.description")).alias("product_description"),
        parse_decimal(F.col("record.unit_price")).alias("unit_price"),
    )


def read_warehouse_file(spark: SparkSession, path: str) -> DataFrame:
    """The (warehouse_id, country) records of a CSV file or folder with a header."""
    return read_by_header(spark, path, schemas.WAREHOUSES)


def read_by_header(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files into `schema`, matching columns by trimmed header name regardless of order.

    Missing columns are filled with nulls, and extra columns are ignored. Multiline values are
    supported, so files are not splittable: export large inputs as multiple files.
    """
    options = {
        **CSV_OPTIONS,
        "header": "true",
        "multiLine": "true",
        "enforceSchema": "false",
    }
    column_types = {column.name: column.dataType for column in schema}
    header = spark.read.options(**options).csv(path).columns
    file_schema = StructType(
        [
            StructField(name, column_types.get(name.strip(), StringType()))
            for name in header
        ]
    )
    df = (
        spark.read.options(**options)
        .csv(path, schema=file_schema)
        .toDF(*map(str.strip, header))
    )
    return union_by_name([create_empty_df(spark, schema), df]).select(*schema.names)


def get_sheet_folder(workbook_path: str, sheet_name: str) -> str:
    """Return a sheet's CSV folder, `<workbook_path>/sheet-<name>`, with the name percent-encoded as needed."""
    return f"{workbook_path}/{_SHEET_PREFIX}{quote(sheet_name, safe=' ')}"


def read_sheets(
    spark: SparkSession, workbook_path: str, schema: StructType = schemas.INVOICE_LINES
) -> DataFrame:
    """Read and union all sheets under `workbook_path`, tagging each row with its `sheet_name`."""
    if not folders.exists(spark, workbook_path):
        raise FileNotFoundError(workbook_path)
    sheet_dfs = [
        read_by_header(spark, f"{workbook_path}/{name}", schema).withColumn(
            _SHEET_COLUMN, F.lit(unquote(name.removeprefix(_SHEET_PREFIX)))
        )
        for name in folders.list_matching_names(
            spark, f"{workbook_path}/{_SHEET_PREFIX}*"
        )
    ]
    return union_by_name([create_empty_df(spark, schema), *sheet_dfs])


def _null_if_empty(column: Column) -> Column:
    return F.nullif(column, F.lit(""))
