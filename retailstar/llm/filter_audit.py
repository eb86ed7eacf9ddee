"""How text filters interact: what each removes, in every order they could run in.

Each document gets a mask of the filters that it fails. Documents of one part
with the same mask and labels form a cell, so the corpus shrinks to a few
cells before any order is looked at. SQL folds then play every order on every
cell: ``transform`` runs over the orders, ``aggregate`` over an order's steps,
and each step yields a struct weighted by the cell's documents. Sums over the
cells, element by element, give the result.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.session import new_work_dir

FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> Column:
    """The bit mask of the filters A to D that a text fails; bit 0 is A.

    A: under 100 words. B: fewer than 80 % of the words are distinct. C: more
    than 10 % of the characters are capitals A to Z. D: holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = [F.size(words) < 100, 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
              100 * capitals.cast("bigint") > 10 * F.length(text), text.rlike(r"[#$%&*|]")]
    return reduce(Column.bitwiseOR, (F.when(f, 1 << bit).otherwise(0) for bit, f in enumerate(failed)))


def _marked(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``mask`` (A to E) of every document, written to the shared folder on the way."""
    text = F.coalesce("text", F.lit(""))
    path = new_work_dir(docs.sparkSession, "marks")
    (docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                 text_failures(text).alias("mask"), F.sha2(text, 256).alias("print")).write.parquet(path))
    marks = docs.sparkSession.read.parquet(path)
    # joined on text and id, so that a text with very many copies is spread over all tasks
    first = marks.groupBy("print").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    repeated = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return (marks.join(first, ["print", "doc_id"], "left")
            .select("doc_id", "part", F.col("mask").bitwiseOR(F.when(repeated, 16).otherwise(0)).alias("mask")))


def _played(orders: list[str]) -> Column:
    """Every step of every order for one cell of ``n`` documents with a ``mask`` and labels: an array of structs of counts."""
    positions = F.lit([[FILTERS.index(f) for f in order] for order in orders])
    nothing = F.expr("CAST(array() AS array<struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">>)")

    def step(state: Column, position: Column) -> Column:
        fails = F.expr("mask").bitwiseAND(F.call_function("shiftleft", F.lit(1), position)) != 0
        removed = fails & ~state["gone"]
        only = F.col("mask") == F.call_function("shiftleft", F.lit(1), position)
        cases = (~fails & ~state["gone"], removed, fails & state["gone"], only, removed & F.col("good"), removed & F.col("toxic"))
        counts = F.struct(*(F.when(case, F.col("n")).otherwise(F.lit(0).cast("bigint")).alias(name)
                            for name, case in zip(COUNTS, cases, strict=True)))
        return F.struct((state["gone"] | fails).alias("gone"), F.concat(state["steps"], F.array(counts)).alias("steps"))

    start = F.struct(F.lit(False).alias("gone"), nothing.alias("steps"))
    return F.flatten(F.transform(positions, lambda order: F.aggregate(order, start, step, lambda state: state["steps"])))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Document counts per ``part`` (language), ``filter_order`` and ``step``.

    ``kept`` remain after the step and ``removed`` go at it; ``redundant`` fail
    its filter but went earlier; ``unique_fails`` fail no other filter;
    ``good_lost`` and ``toxic_lost`` are the removed ones labelled so by any row
    of ``labels``. ``shapley`` is what the step's filter removes, summed over all
    orders. Filter E drops texts that a smaller ``doc_id`` has as well.

    A null text counts as empty and a null language as ''. Documents with a null
    id have no labels and are never repeats; of equal texts under one id none is
    the other's repeat. No documents give no rows.
    """
    marks = _marked(docs)
    flag = lambda name: F.max(F.coalesce(F.col(name) == 1, F.lit(False))).alias(name)
    known = labels.groupBy("doc_id").agg(flag("quality"), flag("toxic"))
    cells = (marks.join(known, "doc_id", "left")
             .groupBy("part", "mask", F.coalesce("quality", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
             .agg(F.count("*").alias("n")))
    orders = ["".join(p) for p in permutations(FILTERS)]
    sums = (cells.select("part", F.posexplode(_played(orders)).alias("at", "counts"))
            .groupBy("part", "at").agg(*(F.sum(f"counts.{c}").alias(c) for c in COUNTS)))
    order, step = F.lit(orders)[F.floor(F.col("at") / 5).cast("int")], F.col("at") % 5 + 1
    by_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return (sums.select("part", order.alias("filter_order"), step.cast("int").alias("step"), *COUNTS)
            .withColumn("shapley", F.sum("removed").over(by_filter)))
