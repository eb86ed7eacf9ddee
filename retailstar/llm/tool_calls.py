"""Link tool calls to their results, check their arguments, order them and write them as canonical JSON.

Everything is DataFrame expressions: calls meet results in a hash join on their
identifiers, arguments are parsed as variants, whose type is checked against
the tool's parameters, and the order follows the calls that a call waits for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.session import new_work_dir

# What the JSON types of a schema accept, by the start of a variant's SQL type.
JSON_TYPES = {
    "string": ["STRING"],
    "integer": ["BIGINT", "DECIMAL(%,0)"],
    "number": ["BIGINT", "DECIMAL%", "DOUBLE", "FLOAT"],
    "boolean": ["BOOLEAN"],
    "array": ["ARRAY%"],
    "object": ["OBJECT%"],
    "null": ["VOID"],
}


def _fits(value: Column, json_type: Column) -> Column:
    """Whether a variant has the JSON type; an unknown type name accepts nothing."""
    found = F.schema_of_variant(value)
    fits = F.lit(False)
    for name, kinds in JSON_TYPES.items():
        some = F.lit(False)
        for kind in kinds:
            some = some | found.like(kind)
        fits = fits | ((json_type == name) & some)
    return fits


def _one_per_id(df: DataFrame, rest: list[str], count: str) -> DataFrame:
    """The earliest row of each identifier, and how many there are."""
    usable = df.where("conv_id is not null and call_id is not null")
    return (usable.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", *rest)).alias("x"), F.count("*").alias(count))
            .select("conv_id", "call_id", "x.*", count))


def _left_over(df: DataFrame, rest: list[str], first: DataFrame, count: str, repeated: str) -> DataFrame:
    """The different rows that no link covers, with their ``error``: those without identifier and later ones of a repeated one."""
    again = first.where(F.col(count) > 1).select("conv_id", "call_id", F.struct("turn", *rest).alias("first"))
    later = df.join(again, ["conv_id", "call_id"]).where(~F.struct("turn", *rest).eqNullSafe(F.col("first"))).drop("first")
    nameless = df.where("conv_id is null or call_id is null")
    return (later.withColumn("error", F.lit(repeated)).unionByName(nameless.withColumn("error", F.lit("no identifier")))
            .distinct())


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id``, ``level``: how many calls come before one in its chain; null in and behind a cycle.

    ``after`` names the call that a call waits for; one that doesn't exist
    counts as done. Each pass doubles the part of the chain that is known, so
    their number grows with the logarithm of the longest chain.
    """
    spark = calls.sparkSession
    known = calls.select("conv_id", "call_id")
    waits = (calls.select("conv_id", "call_id", F.col("after")).join(
        known.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("exists")), ["conv_id", "after"], "left")
        .select("conv_id", "call_id", F.when(F.col("exists"), F.col("after")).alias("after"),
                F.col("exists").isNotNull().cast("bigint").alias("level")))
    most = calls.count()
    reach = 1
    while True:
        path = new_work_dir(spark, "levels")
        waits.write.parquet(path)
        waits = spark.read.parquet(path)
        if reach > most or waits.where("after is not null").isEmpty():
            break
        ahead = waits.select("conv_id", F.col("call_id").alias("after"), F.col("after").alias("next"),
                             F.col("level").alias("more"))
        waits = waits.join(ahead, ["conv_id", "after"], "left").select(
            "conv_id", "call_id", F.col("next").alias("after"),
            (F.col("level") + F.coalesce("more", F.lit(0))).alias("level"))
        reach *= 2
    return waits.select("conv_id", "call_id", F.when(F.col("after").isNull(), F.col("level")).alias("level"))


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per call identifier of a conversation, with its result, and one for each row that can't be linked.

    ``calls``: conv_id, turn, call_id, name, arguments (JSON text), after (the
    call it waits for, or null). ``results``: conv_id, turn, call_id, content.
    ``parameters``: tool, parameter, type (a JSON type name), required.

    Returns conv_id, call_id, level and turn (sorting by them puts every call
    behind those it waits for), errors (sorted, empty if the link is sound) and
    message (canonical JSON: sorted keys, no blanks, null fields left out). Of
    repeated identifiers the earliest turn is linked. Every other different call
    or result of theirs, and every one without conversation or identifier, is
    a row of its own with an error. Those rows and results without a call have
    a null level. Exact copies give one row.
    """
    calls = calls.select("conv_id", "turn", "call_id", "name", "arguments", "after")
    results = results.select("conv_id", "turn", "call_id", "content")
    asked = _one_per_id(calls, ["name", "arguments", "after"], "n_calls")
    given = _one_per_id(results, ["content"], "n_results")
    left_over = (_left_over(calls, ["name", "arguments", "after"], asked, "n_calls", "repeated call")
                 .withColumn("content", F.lit(None).cast("string")).unionByName(
                     _left_over(results, ["content"], given, "n_results", "repeated result"), allowMissingColumns=True))
    given = given.withColumnRenamed("turn", "result_turn")
    tools = (parameters.where("tool is not null").groupBy(F.col("tool").alias("name"))
             .agg(F.collect_set(F.struct("parameter", "type", "required")).alias("accepts")))
    linked = (asked.join(call_levels(asked), ["conv_id", "call_id"]).join(tools, "name", "left")
              .join(given, ["conv_id", "call_id"], "full"))

    value = F.try_parse_json("arguments")
    is_object = F.coalesce(F.schema_of_variant(value).like("OBJECT%"), F.lit(False))
    members = F.from_json(F.when(is_object, F.col("arguments")), "map<string,variant>")
    linked = linked.withColumn("value", value).withColumn("is_object", is_object).withColumn("members", members)
    called = F.col("n_calls").isNotNull()
    error = lambda condition, text: F.when(condition, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    names = F.map_keys("members")
    missing = F.filter("accepts", lambda p: p["parameter"].isNotNull() & F.coalesce(p["required"], F.lit(False))
                       & ~F.array_contains(names, p["parameter"]))
    wrong = F.filter("accepts", lambda p: F.array_contains(names, p["parameter"])
                     & ~_fits(F.col("members")[p["parameter"]], p["type"]))
    unknown = F.array_except(names, F.transform("accepts", lambda p: p["parameter"]))
    listed = lambda found, text: F.coalesce(found, F.array().cast("array<string>")) if text is None else F.coalesce(
        F.transform(found, lambda p: F.concat(F.lit(text), p)), F.array().cast("array<string>"))
    errors = F.concat(
        error(~called, "result without call"),
        error(called & F.col("n_results").isNull(), "no result"),
        error(F.col("n_calls") > 1, "repeated call"),
        error(F.col("n_results") > 1, "repeated result"),
        error(called & (F.col("result_turn") <= F.col("turn")), "result before call"),
        error(called & F.col("level").isNull(), "waits for itself"),
        error(called & F.col("accepts").isNull(), "unknown tool"),
        error(called & ~F.col("is_object"), "arguments are no JSON object"),
        listed(F.transform(missing, lambda p: p["parameter"]), "missing: "),
        listed(F.transform(wrong, lambda p: p["parameter"]), "wrong type: "),
        listed(unknown, "unexpected: "))
    # a variant's object fields are kept in the order of their names
    message = F.to_json(F.struct(
        F.col("value").alias("arguments"), F.col("call_id").alias("id"), F.col("name"), F.col("content").alias("result")))
    rows = linked.select("conv_id", "call_id", "level", F.coalesce("turn", "result_turn").alias("turn"),
                         F.sort_array(errors).alias("errors"), message.alias("message"))
    return rows.unionByName(left_over.withColumn("value", value).select(
        "conv_id", "call_id", F.lit(None).cast("bigint").alias("level"), "turn", F.array("error").alias("errors"),
        message.alias("message")))
