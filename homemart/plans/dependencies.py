"""Data-quality rules found in the data: columns that others determine, such as a city by its ZIP code.

A rule is judged by its groups, the rows with equal determining values.  Each row is dealt once
by each of its columns, so that groups lie whole in one task, which counts them for all rules at a
time.  Values that very many rows share deal no rows: a group of nothing but such values is
counted where its rows lie, and the few counts are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemart.sources.tables import read_table

CHECKED_COLUMNS = ("city", "state", "zip_code", "county", "property_type", "status", "listing_type", "mls_name", "listing_agent_name",
                   "listing_agent_email", "listing_agent_website", "listing_office_name", "listing_office_email")
RULES = "determinants string, dependent string, checked_rows bigint, breaking_rows bigint, violation_rate double"
COMMON_SHARE = 0.01  # a value of more rows than this share deals no rows
TASK_ROWS = 50_000  # rows of the table for each task that counts
CHUNK_ROWS = 400_000  # undealt rows counted at a time
# Per rule, either many whole groups at once, or the rows of one value in one group (given, value).
COUNTS = "rule int, given bigint, value bigint, groups bigint, n bigint"

Rule = tuple[tuple[int, ...], int]  # places of the determining columns, and of the dependent one


def _rule_counts(codes: np.ndarray, dealt_by: int | None, rules: dict[tuple[int, ...], list[tuple[int, int]]], common: list[np.ndarray]) -> Iterator[tuple]:
    """Rows of COUNTS for ``codes``, a row per table row and a column per checked column.

    A row counts for a rule where its first determining value that is not common was dealt; if all are
    common, where its dependent value was dealt, and if that is common too, where it was not dealt at all.
    """
    seen, dense = zip(*[np.unique(column, return_inverse=True) for column in codes.T])
    usual = [np.isin(values, few)[places] for values, few, places in zip(seen, common, dense)]
    for givens, dependents in rules.items():
        whole = dealt_by in givens
        before = givens[:givens.index(dealt_by)] if whole else givens
        rows = np.flatnonzero(np.logical_and.reduce([usual[c] for c in before])) if before else np.arange(len(codes))
        group = np.zeros(len(rows), np.int64)
        for c in givens:
            group = np.unique(group * len(seen[c]) + dense[c][rows], return_inverse=True)[1]
        for rule, dependent in dependents:
            if not whole and dealt_by not in (None, dependent):
                continue
            chosen = usual[dependent][rows] if dealt_by is None else slice(None)
            pairs = np.sort(group[chosen] * len(seen[dependent]) + dense[dependent][rows][chosen])
            if not len(pairs):
                continue
            starts = np.flatnonzero(np.diff(pairs, prepend=-1))
            n, of_group = np.diff(starts, append=len(pairs)), pairs[starts] // len(seen[dependent])
            if whole:
                firsts = np.flatnonzero(np.diff(of_group, prepend=-1))
                yield [rule], [None], [None], [len(firsts)], [np.maximum.reduceat(n, firsts).sum()]
                continue
            if dealt_by is not None:  # no other task has these values, so only the most frequent can matter
                order = np.lexsort((n, of_group))
                order = order[np.flatnonzero(np.diff(of_group[order], append=-1))]
                starts, n, of_group = starts[order], n[order], of_group[order]
            example = np.zeros(len(rows), np.int64)  # a row of each group
            example[group] = rows
            given = np.zeros(len(n), np.int64)
            for c in givens:
                given = given * 0x9E3779B97F4A7C1 + codes[example[of_group], c]
            yield [rule] * len(n), given, seen[dependent][pairs[starts] % len(seen[dependent])], [1] * len(n), n


def _counter(rules: Sequence[Rule], common: list[np.ndarray]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the rules over the rows of one task: ``codes`` and the place of the column they were dealt by, if any."""
    grouped: dict[tuple[int, ...], list[tuple[int, int]]] = {}
    for i, (givens, dependent) in enumerate(rules):
        grouped.setdefault(givens, []).append((i, dependent))

    def counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        dealt_by, codes = (np.concatenate(x) for x in zip(*parts))
        for place in np.unique(dealt_by).tolist():
            for columns in _rule_counts(codes[dealt_by == place], None if place < 0 else place, grouped, common):
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), *[pa.int64()] * 4))], ["rule", "given", "value", "groups", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            place = batch.column("dealt_by").to_numpy()
            parts.append((place, batch.column("codes").flatten().to_numpy().reshape(len(place), -1)))
            held += len(place)
            if held >= CHUNK_ROWS and place[0] < 0:  # dealt rows are counted together
                yield from counted(parts)
                parts, held = [], 0
        if held:
            yield from counted(parts)

    return count


def _judged(table: DataFrame, total: int, columns: Sequence[str], rules: Sequence[Rule]) -> dict[int, tuple[int, int]]:
    """Per rule, the number of different determining values and of rows that can stay, of ``total`` rows."""
    spark = table.sparkSession
    coded = table.select(*[F.xxhash64(F.col(c), F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    common = [list(values) for values in coded.freqItems(coded.columns, COMMON_SHARE).first()]
    codes = F.array(*coded.columns).alias("codes")
    dealing = F.array_compact(F.array(*[F.when(~F.col(c).isin(few), F.struct(F.lit(i).alias("dealt_by"), F.col(c).alias("code")))
                                        for i, (c, few) in enumerate(zip(coded.columns, common))]))
    tasks = max(spark.sparkContext.defaultParallelism, total // TASK_ROWS)
    dealt = coded.select(codes, F.inline(dealing)).repartition(tasks, "dealt_by", "code").select("dealt_by", "codes")
    count = _counter(rules, [np.array(few, np.int64) for few in common])
    counts = dealt.mapInArrow(count, COUNTS).unionByName(coded.select(F.lit(-1).alias("dealt_by"), codes).mapInArrow(count, COUNTS))
    found = (counts.groupBy("rule", "given", "value").agg(F.sum("groups").alias("groups"), F.sum("n").alias("n"))
             .groupBy("rule", "given").agg(F.when(F.col("given").isNull(), F.sum("groups")).otherwise(1).alias("groups"), F.max("n").alias("n"))
             .groupBy("rule").agg(F.sum("groups"), F.sum("n")))
    return {rule: (groups, staying) for rule, groups, staying in found.collect()}  # one row per rule


def dependencies(table: DataFrame, columns: Sequence[str], most_determinants: int = 2, tolerance: float = 0.05) -> DataFrame:
    """Minimal rules that hold in ``table`` but for a share of at most ``tolerance``.

    breaking_rows are the fewest rows to remove for the rule to hold everywhere.  checked_rows leaves one row per
    determining value out, as a value seen once proves nothing.  Nulls equal each other.  Rows: determinants
    (joined by commas, '' for none), dependent, checked_rows, breaking_rows and violation_rate.
    """
    places = sorted(range(len(columns)), key=lambda i: columns[i])
    rules = [(givens, dependent) for size in range(most_determinants + 1) for givens in combinations(places, size)
             for dependent in places if dependent not in givens]
    total = table.count()
    judged = _judged(table, total, columns, rules) if total else {}
    found: list[tuple[str, str, int, int, float]] = []
    determined: dict[int, list[set[int]]] = {i: [] for i in places}
    for i, (givens, dependent) in enumerate(rules if total else []):  # fewer determinants come first
        groups, staying = judged[i]
        checked, breaking = total - groups, total - staying
        if checked and breaking <= tolerance * checked and not any(known <= set(givens) for known in determined[dependent]):
            determined[dependent].append(set(givens))
            found.append((",".join(columns[c] for c in givens), columns[dependent], checked, breaking, breaking / checked))
    return table.sparkSession.createDataFrame(found, RULES)


def discover_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules that hold in each raw listing table."""
    of = lambda name: dependencies(read_table(spark, data_dir, name), CHECKED_COLUMNS).select(F.lit(name).alias("table_name"), "*")
    return of("sale_listings").unionByName(of("rent_listings"))
