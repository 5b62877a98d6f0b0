"""Parsing and schema inference for columns of JSON documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from varve.functions import json_values
from varve.operators.joins import union_all
from varve.session import materialize

# Nesting levels traversed per pass. This only affects the query plan: deeper values carry over to the next pass.
LEVELS_PER_PASS = 4

END_MARKER = "varve: end of document"


def parse_json_objects(
    df: DataFrame, json_col: str, declared_fields: json_values.Declared, output_col: str
) -> DataFrame:
    """Parse the declared fields of `json_col` into `output_col`, which is null unless the input is a valid JSON object."""
    fields = _extract_complete_value(
        F.col(output_col), json_values.reader_schema(declared_fields).simpleString()
    )
    # A generator stops Spark from inlining the parse expression into every downstream filter and projection.
    return _parse_with_end_marker(df, json_col, output_col).withColumn(
        output_col, F.explode(F.array(fields))
    )


def _parse_with_end_marker(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse `json_col` with an end marker appended, since Spark's parser ignores anything after the first value."""
    # Duplicate keys are valid JSON (the last value is kept), but the parser has no per-call option to allow them.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn(
        output_col,
        F.try_parse_json(F.concat(F.lit("["), json_col, F.lit(f',"{END_MARKER}"]'))),
    )


def _extract_complete_value(value_with_marker: Column, data_type: str) -> Column:
    is_complete = F.try_variant_get(value_with_marker, "$[1]", "string") == END_MARKER
    return F.when(is_complete, F.try_variant_get(value_with_marker, "$[0]", data_type))


def infer_field_types(df: DataFrame, json_col: str) -> DataFrame:
    """Return one row per field path in the valid objects of `json_col`, with the common `data_type` of its values.

    `path` joins field names with '.' and marks array elements with '[]'; `steps` lists the same names, with null
    for array elements. Mixed-type and all-null fields fall back to 'string', and their nested paths are omitted.
    """
    branch, depth = F.col("branch"), F.col("depth")
    nodes_df = _extract_leaf_paths(df, json_col).select(
        branch, F.explode(F.sequence(F.lit(1), F.size(branch))).alias("depth")
    )
    steps = F.slice(branch["name"], 1, depth)
    path_segments = F.transform(
        steps, lambda name: F.coalesce(F.concat(F.lit("."), name), F.lit("[]"))
    )
    nodes_df = nodes_df.withColumns(
        {"steps": steps, "path": F.substr(F.concat_ws("", path_segments), F.lit(2))}
    )

    observed_types = F.sort_array(F.collect_set(F.element_at(branch, depth)["kind"]))
    common_type = F.when(F.size(observed_types) == 1, observed_types[0]).when(
        observed_types == F.lit(["bigint", "double"]), "double"
    )
    types_df = nodes_df.groupBy("path").agg(
        common_type.otherwise("string").alias("data_type")
    )

    # Truncate each branch at its first 'string' node. Each group is one branch, so its size is bounded by the depth.
    typed_node = F.struct("depth", "path", "data_type", "steps")
    first_string_depth = F.min(F.when(F.col("data_type") == "string", depth))
    return (
        nodes_df.join(types_df, "path")
        .groupBy(branch)
        .agg(
            F.collect_list(typed_node).alias("nodes"),
            F.coalesce(first_string_depth, F.max(depth)).alias("last_depth"),
        )
        .select(F.inline("nodes"), "last_depth")
        .filter(depth <= F.col("last_depth"))
        .groupBy("path", "data_type")
        .agg(F.min("steps").alias("steps"))
    )


def _extract_leaf_paths(df: DataFrame, json_col: str) -> DataFrame:
    """Return the distinct root-to-leaf paths in the documents, each as an array of (name, kind).

    Each pass flattens several nesting levels. Only values nested more deeply are processed in the next pass.
    """
    spark = df.sparkSession
    parsed_df = _parse_with_end_marker(
        df.select(json_col).filter(F.col(json_col).rlike(r"\A\s*\{")),
        json_col,
        "_parsed",
    )
    empty_path = F.array().cast("array<struct<name: string, kind: string>>")
    pending_df = parsed_df.select(
        empty_path.alias("branch"),
        _extract_complete_value(F.col("_parsed"), "variant").alias("node"),
    )
    path_dfs = []
    while True:
        step_cols = []
        for level in range(LEVELS_PER_PASS):
            children_df = pending_df.lateralJoin(
                spark.tvf.variant_explode_outer(F.col("node").outer())
            )
            step = F.struct(
                F.col("key").alias("name"),
                json_values.kind(F.col("value")).alias("kind"),
            )
            step = F.when(F.col("pos").isNotNull(), step).alias(f"step_{level}")
            pending_df = children_df.select(
                "branch", *step_cols, step, F.col("value").alias("node")
            )
            step_cols.append(f"step_{level}")
        extended_path = F.concat("branch", F.array_compact(F.array(*step_cols))).alias(
            "branch"
        )
        is_container = F.col(step_cols[-1])["kind"].isin("struct", "array")
        paths_df = materialize(
            pending_df.select("branch", *step_cols)
            .distinct()
            .select(extended_path, is_container.alias("goes_on"))
        )
        path_dfs.append(paths_df.select("branch"))
        if paths_df.filter("goes_on").isEmpty():
            return union_all(path_dfs).filter(F.size("branch") > 0).distinct()
        pending_df = materialize(
            pending_df.filter(is_container).select(extended_path, "node")
        )


def build_merged_schema(types_df: DataFrame) -> StructType:
    """Build a `from_json` schema with a field for every path returned by `infer_field_types`."""
    paths = types_df.select("steps", "data_type").collect()
    children: dict[tuple, dict] = {}
    for (*parent, name), data_type in paths:
        children.setdefault(tuple(parent), {})[name] = data_type
    scalar_types = {
        "boolean": BooleanType(),
        "bigint": LongType(),
        "double": DoubleType(),
        "string": StringType(),
    }

    def build_type(steps, data_type):
        child_types = {
            name: build_type((*steps, name), kind)
            for name, kind in children.get(steps, {}).items()
        }
        if data_type == "struct":
            return StructType(
                [StructField(name, child_types[name]) for name in sorted(child_types)]
            )
        return (
            ArrayType(child_types.get(None, StringType()))
            if data_type == "array"
            else scalar_types[data_type]
        )

    return build_type((), "struct")
