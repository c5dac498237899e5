"""Labelling, selection and ordering of long series tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricegrid.layouts import FOOD_CODE_LENGTH, FOOD_PREFIX, FOOD_TOTAL_CODE


@dataclass(frozen=True)
class Lookup:
    """A validated label lookup."""

    df: DataFrame
    code: str
    name: str
    label: str

    @cached_property
    def rows(self) -> tuple[tuple[str, str, str, int], ...]:
        """(code, name, label, line_no) in line order.

        Only wide reports collect these, where every label is an output column.
        """
        rows = map(tuple, self.df.select(self.code, self.name, self.label, "line_no").collect())
        return tuple(sorted(rows, key=lambda r: (r[3] is None, r[3])))

    def code_of(self, label: str) -> str | None:
        return next((r[0] for r in self.rows if r[2] == label), None)


def load_lookup(df: DataFrame, code: str, name: str, label: str) -> Lookup:
    """A lookup whose codes and labels are proved unique and whose labels are not null.

    That is what lets labels serve as report columns and display order.
    """
    n, labelled, labels, coded, codes = df.agg(
        F.count("*"), F.count(label), F.countDistinct(label), F.count(code), F.countDistinct(code)
    ).first()
    if labelled < n:
        raise ValueError(f"label lookup has a null {label}")
    if labels < n:
        raise ValueError(f"label lookup repeats a {label}")
    if codes < coded or coded < n - 1:
        raise ValueError(f"label lookup repeats a {code}")
    return Lookup(df, code, name, label)


def attach_labels(facts: DataFrame, lookup: Lookup, order_as: str | None = None, on: tuple[str, str] = ("code", "name")) -> DataFrame:
    """Left join of facts to the lookup on code and name together, exactly; unmatched rows keep nulls.

    Case, white space and spelling are part of the key, so a name that differs only by a trailing
    space gets no label.
    """
    cols = [F.col(lookup.code).alias("_lk_code"), F.col(lookup.name).alias("_lk_name"), F.col(lookup.label)]
    if order_as:
        cols.append(F.col("line_no").alias(order_as))
    labels = lookup.df.select(*cols)
    cond = (facts[on[0]] == labels["_lk_code"]) & (facts[on[1]] == labels["_lk_name"])
    return facts.join(labels, cond, "left").drop("_lk_code", "_lk_name")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The row of each key that is greatest in ``order``; one aggregation, combined map-side."""
    payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*payload), F.struct(*order_cols)).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])
    )


def top_per_group(df: DataFrame, keys: Sequence[str], order_desc: Sequence[str], n: int) -> DataFrame:
    """The ``n`` rows of each group greatest in ``order_desc``; Spark limits each group map-side."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_desc])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def code_level(code: Column) -> Column:
    """Hierarchy level of an all-digit code (its length); null for ``0999`` and codes with other characters."""
    return F.when(code.rlike("^[0-9]+$") & (code != "0999"), F.length(code))


def code_parent(code: Column) -> Column:
    """The code without its last character, for codes below the top level; null otherwise."""
    return F.when(code_level(code) > 2, code.substr(F.lit(1), F.length(code) - 1))


def code_levels(division_codes: DataFrame) -> DataFrame:
    """Level and parent of every division code, with the number of sources that use it."""
    return division_codes.groupBy("code").agg(F.countDistinct("source").alias("n_sources")).select(
        "code", code_level(F.col("code")).cast("int").alias("level"), code_parent(F.col("code")).alias("parent"), "n_sources"
    )


def hierarchy_orphans(division_codes: DataFrame) -> DataFrame:
    """Codes whose parent code is absent from the same source's divisions sheet."""
    codes = division_codes.select("source", "code").distinct()
    with_parent = codes.select("source", "code", code_parent(F.col("code")).alias("parent")).filter(
        F.col("parent").isNotNull()
    )
    present = codes.select("source", F.col("code").alias("parent"))
    return with_parent.join(present, ["source", "parent"], "left_anti").select("source", "code", "parent")


def filter_code_level(df: DataFrame, prefix: str, length: int, code: str = "code") -> DataFrame:
    """One level of one branch of the code hierarchy: codes starting with ``prefix`` of ``length``
    characters (``01`` and 4 keep ``0111`` but not ``01``, ``011``, ``01111`` or ``0999``)."""
    return df.filter(F.col(code).startswith(prefix) & (F.length(code) == length))


def food_series(groups_long: DataFrame, divisions_long: DataFrame, code: str = "code") -> DataFrame:
    """Food total from the groups table plus the four-character food codes of the divisions table,
    appended by name with duplicates kept."""
    total = groups_long.filter(F.col(code) == FOOD_TOTAL_CODE)
    foods = filter_code_level(divisions_long, FOOD_PREFIX, FOOD_CODE_LENGTH, code)
    return total.unionByName(foods)


def previous_month_value(df: DataFrame, keys: Sequence[str], value: str = "cpi_index", tie: str | None = None, every: bool = False) -> DataFrame:
    """Adds ``prev_index``: the non-null ``value`` of the same keys one calendar month earlier.

    A range frame over a month number reaches exactly the previous calendar month, however many
    months are missing; when that month occurs in several rows the greatest ``tie`` wins.  With
    ``every``, all its values are listed, the greatest first.
    """
    month_no = F.year("date_month") * 12 + F.month("date_month")
    w = Window.partitionBy(*keys).orderBy(month_no).rangeBetween(-1, -1)
    if every:
        prev = F.sort_array(F.collect_list(value).over(w), asc=False)
    elif tie is None:
        prev = F.max(F.col(value)).over(w)
    else:
        prev = F.max(F.when(F.col(value).isNotNull(), F.struct(F.col(tie), F.col(value)))).over(w)[value]
    return df.withColumn("prev_index", prev)


def flag_pct_disagreement(df: DataFrame, max_gap: float) -> DataFrame:
    """Rows whose published percent change is further than ``max_gap`` points from the implied one."""
    implied = F.lit(100.0) * (F.try_divide(F.col("cpi_index"), F.col("prev_index")) - F.lit(1.0))
    qualifies = F.col("cpi_index").isNotNull() & F.col("pct_change").isNotNull() & F.col("prev_index").isNotNull()
    return df.withColumn("implied", implied).filter(qualifies & (F.abs(F.col("implied") - F.col("pct_change")) > max_gap))
