"""Readers for directories of multi-line JSON files, each containing one document or an array of documents.

Files are selected by a case-sensitive glob pattern. Each file is validated as a whole: one that is not complete,
valid JSON is flagged as `damaged` and yields none of its documents. Spark skips empty files and files whose names
begin with '_' or '.'.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from varve.functions.json_values import Declared, cast_to_declared_types
from varve.operators.documents import END_MARKER, parse_json_objects
from varve.session import create_literal_df
from varve.sources import files

ALL_FILES_GLOB = "*"
JSON_GLOB = "*.json"

_FILE_CONTENT_SCHEMA = "text string"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Metadata key that stores the original JSON name of a view's field.
_JSON_NAME_METADATA_KEY = "member"


def read_documents(
    spark: SparkSession, folder: str, pattern: str = JSON_GLOB
) -> DataFrame:
    """Read one row per document, with its `file_name`, position in the file (`doc_no`) and full JSON (`doc`).

    A malformed file yields a single row flagged as `damaged`, with the entire file content in `doc`.
    """
    return _split_into_documents(
        spark.read.schema(_FILE_CONTENT_SCHEMA).text(
            folder, wholetext=True, pathGlobFilter=pattern
        )
    )


def stream_documents(
    spark: SparkSession,
    folder: str,
    pattern: str = JSON_GLOB,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream newly arrived files, producing the same rows as `read_documents`."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    # A file may be renamed into place long after it was written, and the default one-week maxFileAge would skip it.
    reader = spark.readStream.schema(_FILE_CONTENT_SCHEMA).options(
        maxFileAge="36500d", **rate_limit_options
    )
    return _split_into_documents(
        reader.text(folder, wholetext=True, pathGlobFilter=pattern)
    )


def list_files(spark: SparkSession, folder: str, pattern: str = JSON_GLOB) -> DataFrame:
    """List each `file_name` currently in `folder`, whether it `matches` the read filter, and whether it is `empty`."""
    glob = spark._jvm.org.apache.hadoop.fs.GlobPattern(pattern)
    file_rows = [
        (name, not name.startswith(("_", ".")) and glob.matches(name), size == 0)
        for name, size in files.list_file_sizes(spark, folder).items()
    ]
    return create_literal_df(
        spark, file_rows, "file_name string, matches boolean, empty boolean"
    )


def _split_into_documents(contents_df: DataFrame) -> DataFrame:
    """Split files into documents directly after the scan, as intermediate steps would hold extra copies of each file."""
    # Spark returns a URI-encoded name, in which a plus sign is literal and must not be decoded as a space.
    file_name = F.url_decode(
        F.replace(
            F.substring_index(F.input_file_name(), "/", -1), F.lit("+"), F.lit("%2B")
        )
    )
    entries = F.posexplode(_parse_file_entries(F.ltrim("text", F.lit("\ufeff")))).alias(
        "doc_no", "entry"
    )
    return contents_df.select(file_name.alias("file_name"), entries).select(
        "file_name",
        F.col("doc_no").cast("bigint").alias("doc_no"),
        F.coalesce("entry.doc", F.lit("null")).alias("doc"),
        "entry.damaged",
    )


def _parse_file_entries(text: Column) -> Column:
    """Parse a file into an array of (doc, damaged): one entry per document, or the full text if it is malformed."""
    # A regex would first copy the whole file into a Java string.
    is_array = F.ltrim(text, F.lit(" \t\r\n")).startswith("[")
    array_fragments = (
        F.when(is_array, "").otherwise("["),
        text,
        F.when(is_array, "").otherwise("]"),
    )
    # Spark ignores trailing content after a JSON value. Detect it with a sentinel that must directly follow the value.
    text_with_sentinel = F.concat(
        F.lit("["), *array_fragments, F.lit(f',["{END_MARKER}"]]')
    )

    def build_entry(doc: Column, damaged: bool) -> Column:
        return F.struct(doc.alias("doc"), F.lit(damaged).alias("damaged"))

    def to_validated_entries(parsed: Column) -> Column:
        documents = F.get(parsed, 0)
        is_complete = (F.size(parsed) == 2) & (F.get(parsed, 1) == F.lit([END_MARKER]))
        is_valid = is_complete & (is_array | (F.size(documents) == 1))
        valid_entries = F.transform(
            documents, lambda doc: build_entry(doc, damaged=False)
        )
        return F.when(is_valid, valid_entries).otherwise(
            F.array(build_entry(text, damaged=True))
        )

    # Bind the result to a lambda argument so the file is parsed once, however often the result is referenced.
    return F.transform(
        F.array(
            F.from_json(
                text_with_sentinel, "array<array<string>>", _STRICT_JSON_OPTIONS
            )
        ),
        to_validated_entries,
    )[0]


def with_parsed_fields(documents_df: DataFrame, declared_fields: Declared) -> DataFrame:
    """Add the declared fields (null if invalid) and a `readable` flag for documents that parse as JSON objects."""
    parsed = F.col("_parsed")
    field_columns = (
        cast_to_declared_types(parsed[name], field_type).alias(name)
        for name, field_type in declared_fields.items()
    )
    parsed_df = parse_json_objects(documents_df, "doc", declared_fields, "_parsed")
    return parsed_df.select(
        *documents_df.columns, parsed.isNotNull().alias("readable"), *field_columns
    )


def register_json_view(
    spark: SparkSession,
    folder: str,
    view_name: str,
    pattern: str = JSON_GLOB,
    scalars_as_text: bool = False,
) -> DataFrame:
    """Register the documents in valid files as a temporary view, with a schema inferred from all of them.

    SQL is case-insensitive and JSON is not. When field names differ only in case, the one that sorts last
    (favoring lowercase) keeps its name and the others get a numeric suffix, as in `id` and `ID_2`.
    """
    inference_session = spark.newSession()
    inference_session.conf.set("spark.sql.caseSensitive", "true")
    documents_df = read_documents(spark, folder, pattern).filter(~F.col("damaged"))
    view_df = documents_df.select()
    if documents_df.inputFiles():
        options = {
            "multiLine": True,
            "pathGlobFilter": pattern,
            "primitivesAsString": scalars_as_text,
        }
        schema = (
            inference_session.read.options(**_STRICT_JSON_OPTIONS)
            .json(folder, mode="DROPMALFORMED", **options)
            .schema
        )
        parsed = F.from_json("doc", schema).cast(_disambiguate_field_names(schema))
        view_df = (
            documents_df.select(F.inline(F.array(parsed))) if schema.fields else view_df
        )
    view_df.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def _disambiguate_field_names(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_disambiguate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    json_names_by_lowercase = {name.lower(): name for name in sorted(data_type.names)}
    fields = []
    for field in data_type:
        name, suffix = field.name, 1
        while (
            json_names_by_lowercase.setdefault(name.lower(), field.name) != field.name
        ):
            suffix += 1
            name = f"{field.name}_{suffix}"
        fields.append(
            StructField(
                name,
                _disambiguate_field_names(field.dataType),
                metadata={_JSON_NAME_METADATA_KEY: field.name},
            )
        )
    return StructType(fields)


def extract_inferred_field(schema: StructType, *path_segments: str | int) -> Column:
    """Extract a JSON view's field as a string, by a path of case-sensitive names and array indexes; null if missing.

    The inferred schema may lack the field, or represent a parent as a JSON string because of type drift.
    """
    value, data_type = None, schema
    for index, segment in enumerate(path_segments):
        match data_type, segment:
            case StructType(), str() if segment in (
                columns := _map_json_names_to_columns(data_type)
            ):
                name = columns[segment]
                value = F.col(f"`{name}`") if value is None else value[name]
                data_type = data_type[name].dataType
            case ArrayType(), int():
                value = F.get(value, segment)
                data_type = data_type.elementType
            case StringType(), _:
                json_path = "$" + "".join(
                    f"[{remaining_segment!r}]"
                    for remaining_segment in path_segments[index:]
                )
                # get_json_object preserves number formatting, but returns a null element as the string "null".
                is_present = F.try_variant_get(
                    F.try_parse_json(value), json_path, "string"
                ).isNotNull()
                return F.when(is_present, F.get_json_object(value, json_path))
            case _:
                return F.lit(None).cast("string")
    return (
        value.cast("string") if isinstance(data_type, AtomicType) else F.to_json(value)
    )


def _map_json_names_to_columns(struct: StructType) -> dict[str, str]:
    return {
        field.metadata.get(_JSON_NAME_METADATA_KEY, field.name): field.name
        for field in struct
    }
