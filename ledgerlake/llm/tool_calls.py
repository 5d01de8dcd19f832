"""Linking tool calls in conversations with their results, as training records.

Each call is joined with its result by identifier, put after the calls whose
results it uses, checked against its tool's parameters, and written as JSON with
sorted keys and no spaces.  All of it is joins and column expressions; calls stay
rows, so a very long conversation is no single task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_root

KEYS = ["conv_id", "call_id"]
#: Sums in circles of calls stop growing here.
ENDLESS = 2**40


def call_order(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): 1 for calls that use no other call's result, and
    one more than the latest call used for others.  Calls in a circle, or behind
    one, get no row.  Uses of unknown calls don't count.

    A call's step is the greatest of its terms: a number, or a used call's step plus
    a number.  Each round puts the terms of used calls with at most one open term in
    their place, so a chain's known part doubles and no call gains open terms.
    """
    checkpoint_root(calls.sparkSession)
    known = calls.select(*KEYS).distinct()
    uses = calls.select(*KEYS, F.explode("uses").alias("used")).distinct()
    uses = uses.join(known.withColumnRenamed("call_id", "used"), ["conv_id", "used"], "left_semi")
    terms = known.withColumn("used", F.lit(None)).unionByName(uses).withColumn("more", F.lit(1).cast("long"))
    before = None
    while True:
        terms = terms.withColumn("open", F.count("used").over(Window.partitionBy(*KEYS))).checkpoint()
        waiting = terms.where("used IS NOT NULL").count()
        if waiting in (0, before):  # without circles, every round settles a call
            return terms.where("open = 0").select(*KEYS, F.col("more").cast("int").alias("step"))
        before = waiting
        short = terms.where("open < 2").select("conv_id", F.col("call_id").alias("used"), F.col("used").alias("next"), F.col("more").alias("extra"))
        replaced = F.when(F.isnotnull("extra"), F.col("next")).otherwise(F.col("used"))
        total = F.least(F.col("more") + F.coalesce("extra", F.lit(0)), F.lit(ENDLESS))
        terms = terms.join(short, ["conv_id", "used"], "left").select(*KEYS, replaced.alias("used"), total.alias("more"))
        terms = terms.repartition(*KEYS).groupBy(*KEYS, "used").agg(F.max("more").alias("more"))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call: conv_id, call_id, step, problems and record.

    ``calls``: conv_id, call_id, name, arguments (JSON text), uses (call ids);
    ``results``: conv_id, call_id, content; ``tools``: name, parameters (map from
    parameter to JSON type) and required (array).  ``problems`` lists, in order,
    bad or missing arguments, an unknown tool, a missing result and a circle of
    uses; ``record`` is the canonical JSON of the call with its result.  Repeated
    rows count once; of several results the smallest text counts; calls without
    an identifier have no result.  Rows without a conversation belong to one of
    their own.  An integer fits a parameter of type ``number`` too.
    """
    # Within a struct, nulls are equal to each other.
    calls, results = (rows.withColumn("conv_id", F.struct("conv_id")) for rows in (calls, results))
    found = results.groupBy(*KEYS).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    once = calls.select(*KEYS, "name", "arguments", F.coalesce("uses", F.array().cast("array<string>")).alias("uses")).distinct()
    schemas = tools.groupBy("name").agg(F.first("parameters").alias("parameters"), F.first("required").alias("required"))
    joined = once.join(found, KEYS, "left").join(call_order(once), KEYS, "left").join(schemas, "name", "left")
    given = F.from_json("arguments", "map<string, variant>")
    kind = lambda value: F.substring_index(F.lower(F.schema_of_variant(value)), "<", 1)
    json_type = lambda value: F.when(kind(value) == "bigint", "integer").when(kind(value).startswith("decimal") | (kind(value) == "double"), "number").otherwise(kind(value))
    fits = lambda wanted, found: (wanted == found) | ((wanted == "number") & (found == "integer"))
    wrong = F.filter(F.map_keys("given"), lambda k: ~F.coalesce(fits(F.try_element_at("parameters", k), json_type(F.try_element_at("given", k))), F.lit(False)))
    missing = F.array_except("required", F.map_keys("given"))
    note = lambda text, names: F.transform(F.array_sort(names), lambda n: F.concat(F.lit(text), n))
    problem = lambda text, when: F.when(when, F.array(F.lit(text)))
    nothing = F.array().cast("array<string>")
    problems = F.concat(*[F.coalesce(p, nothing) for p in (
        problem("unknown tool", F.isnull("parameters")), problem("arguments are no JSON object", F.isnull("given")),
        note("missing: ", missing), F.when(F.isnotnull("parameters"), note("unfit: ", wrong)),
        problem("no result", F.isnull("answered")), problem("circular", F.isnull("step") & F.isnotnull("call_id")),
    )])
    canonical = F.to_json(F.struct(F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("content").alias("result")))
    return joined.withColumn("given", given).select("conv_id.conv_id", "call_id", "step", problems.alias("problems"), canonical.alias("record"))
