"""Design-based survey estimation with replicate weights.

A survey sample carries a full-sample weight ``w`` and replicate weights
``w_1 .. w_R``.  For any statistic θ (a weighted mean, a share, a total) the
replicate estimates θ_r repeat θ with ``w_r`` in place of ``w``, and

    V = scale · Σ_r (θ_r − θ)²,   scale = 1 / (R · (1 − fay)²)   (Fay's BRR)
    interval = θ ∓ z · √V,        z = Φ⁻¹(1 − (1 − level) / 2)

Deviations are taken from the full-sample estimate and averaged over R (not
R − 1), and the quantile is normal.

Execution plan.  The replicate weights are never joined back to the sample:
each row's ``[w, w_1, .., w_R]`` is exploded in place, so one scan feeds a
hash aggregate keyed by ``(groups, replicate)``.  Partial aggregation on every
task means that only ``groups × (R + 1)`` small rows per task cross the
shuffle, however large the sample; a hot group (a third of all rows) is just
one more hash-map entry on each task and cannot skew a reducer.  The variance
step then runs on that small result with one window and one aggregate that
reuses the window's partitioning.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyframe.functions.exprs import array_of, critical_value, grouped_sql, ident, quoted, sql_string
from surveyframe.sources.tables import numbered_columns

REP = "__replicate"
WT = "__weight"


@dataclass(frozen=True)
class Design:
    """Names the weight columns of a replicate-weight survey sample.

    ``replicates`` lists the replicate weight columns in replicate order; or
    ``packed`` names one array column that holds them.  ``fay`` is Fay's
    coefficient; ``variance_scale`` overrides ``1 / (R (1 - fay)^2)``.
    ``offset`` is added to every replicate weight (never to ids or keys); it
    exists only to reproduce files that were shifted by a constant.
    """

    weight: str
    replicates: tuple[str, ...] = ()
    packed: str | None = None
    count: int | None = None
    fay: float = 0.5
    variance_scale: float | None = None
    level: float = 0.95
    offset: float = 0.0

    def __post_init__(self):
        if not 0 <= self.fay < 1:
            raise ValueError(f"fay must lie in [0, 1), got {self.fay}")
        if self.packed is None and not self.replicates:
            raise ValueError("a design needs replicate weight columns")
        if self.packed is not None and not self.count:
            raise ValueError("a packed design needs the replicate count")
        critical_value(self.level)

    @classmethod
    def from_prefix(cls, df: DataFrame, weight: str, prefix: str, **kw) -> Design:
        """Replicates are the columns ``<prefix><n>``, ordered by ``n``."""
        reps = numbered_columns(df.columns, prefix)
        if not reps:
            raise ValueError(f"no replicate columns named {prefix}<n>")
        return cls(weight=weight, replicates=tuple(reps), **kw)

    @property
    def R(self) -> int:
        return self.count if self.packed is not None else len(self.replicates)

    @property
    def scale(self) -> float:
        if self.variance_scale is not None:
            return float(self.variance_scale)
        return 1.0 / (self.R * (1.0 - self.fay) ** 2)

    @property
    def z(self) -> float:
        return critical_value(self.level)

    def weight_array(self) -> Column:
        """``[w, w_1, .., w_R]``: position 0 is the full sample."""
        if self.packed is not None:
            missing = F.array_repeat(F.lit(None).cast("double"), self.R)
            reps = F.coalesce(quoted(self.packed), missing)
            if self.offset:
                reps = F.transform(reps, lambda w: w + F.lit(self.offset))
            return F.concat(F.array(quoted(self.weight).cast("double")), reps)
        if self.offset:
            return F.concat(F.array(quoted(self.weight).cast("double")),
                            F.transform(array_of(self.replicates), lambda w: w + F.lit(self.offset)))
        return array_of([self.weight, *self.replicates])

    def weight_array_sql(self) -> str:
        """SQL text of :meth:`weight_array`."""
        full = f"array(CAST({ident(self.weight)} AS DOUBLE))"
        if self.packed is not None:
            reps = f"coalesce({ident(self.packed)}, array_repeat(CAST(NULL AS DOUBLE), {self.R}))"
        else:
            reps = "array(" + ", ".join(f"CAST({ident(c)} AS DOUBLE)" for c in self.replicates) + ")"
        if self.offset:
            reps = f"transform({reps}, x -> x + {float(self.offset)!r})"
        return f"concat({full}, {reps})"

    def columns(self) -> list[str]:
        return [self.weight, self.packed] if self.packed is not None else [self.weight, *self.replicates]

    def pack(self, df: DataFrame, keep: Sequence[str], name: str = "rep_weights") -> tuple[DataFrame, Design]:
        """Project ``keep``, the full weight and the replicates packed into one array column.

        Done in the first projection over a wide file, this keeps every later
        step (filters, joins, de-duplication) on a narrow schema while reading
        exactly the same columns.  Returns the narrow frame and its design.
        """
        cols = [ident(c) for c in dict.fromkeys(keep) if c not in (self.weight, name)]
        if self.packed is not None:
            reps = ident(self.packed)
        else:
            reps = "array(" + ", ".join(f"CAST({ident(c)} AS DOUBLE)" for c in self.replicates) + ")"
        narrow = df.selectExpr(*cols, f"CAST({ident(self.weight)} AS DOUBLE) AS {ident(self.weight)}",
                               f"{reps} AS {ident(name)}")
        return narrow, Design(weight=self.weight, packed=name, count=self.R, fay=self.fay,
                              variance_scale=self.variance_scale, level=self.level, offset=self.offset)


# ---------------------------------------------------------------- replicate rows

def replicate_rows(df: DataFrame, design: Design, keep: Sequence[str], size: str | Column | None = None) -> DataFrame:
    """One row per input row and replicate 0..R with columns ``keep``, REP and WT.

    WT is the replicate's weight, times ``size`` when given (for per-unit-of-size
    estimates such as per square foot).  Only ``keep``, the size and the
    weights are read, so the scan below is pruned to those columns.
    """
    keep = list(dict.fromkeys(keep))
    df, size_sql = _size_sql(df, size)
    rows = df.selectExpr(*[ident(c) for c in keep], *([f"{size_sql} AS __size"] if size_sql else []),
                         f"posexplode({design.weight_array_sql()}) AS ({REP}, {WT})")
    if size_sql:
        rows = rows.selectExpr(*[ident(c) for c in keep], REP, f"{WT} * __size AS {WT}")
    return rows


def _size_sql(df: DataFrame, size: str | Column | None) -> tuple[DataFrame, str | None]:
    """SQL text for a size column; a Column expression is first added as ``__size_in``."""
    if size is None:
        return df, None
    if isinstance(size, str):
        return df, f"CAST({ident(size)} AS DOUBLE)"
    return df.withColumn("__size_in", size.cast("double")), "__size_in"


def _aggregate(df: DataFrame, keys: Sequence[str], exprs: Sequence[str]) -> DataFrame:
    """Group by ``keys`` (or the whole table) and compute aggregate SQL expressions.

    Written as one SQL statement over the DataFrame, which Spark plans like
    ``groupBy().agg()`` but which costs a single parse instead of one call per
    column.
    """
    return grouped_sql(df, keys, exprs)


def replicate_weights_long(df: DataFrame, id_cols: Sequence[str], design: Design,
                           replicate: str = "replicate", weight: str = "weight") -> DataFrame:
    """Wide replicate weights to long rows ``(ids.., replicate, weight)``.

    ``replicate`` is the number in the column name (``finalwt12`` gives 12), not
    its position; the full-sample weight gives no row and null weights stay.
    A narrow, shuffle-free explode.
    """
    if design.packed is not None:
        return df.select(*[quoted(c) for c in id_cols],
                         F.posexplode(quoted(design.packed)).alias(replicate, weight)) \
                 .withColumn(replicate, F.col(replicate) + 1)
    off = f" + {float(design.offset)!r}" if design.offset else ""
    pairs = []
    for c in design.replicates:
        number = int(re.search(r"(\d+)$", c).group(1))
        pairs.append(f"named_struct('{replicate}', {number}, '{weight}', CAST({ident(c)} AS DOUBLE){off})")
    return df.select(*[quoted(c) for c in id_cols], F.inline(F.expr("array(" + ", ".join(pairs) + ")")))


def pack_replicates(design: Design, name: str = "rep_weights") -> Column:
    """The replicate weights as one ``array<double>`` column, in replicate order."""
    if design.packed is not None:
        return quoted(design.packed).alias(name)
    return array_of(design.replicates).alias(name)


def attach_long_weights(sample: DataFrame, weights: DataFrame, id_col: str, replicate: str, weight: str,
                        count: int, name: str = "rep_weights") -> DataFrame:
    """Pack long replicate weights ``(id, replicate, weight)`` into an array per unit and join it on.

    A unit without replicate rows gets a null array, which makes the standard
    error of its group missing.  Each unit's array holds exactly ``count``
    entries (absent replicates are null), so it is bounded by the design.  A
    replicate number outside 1 to ``count`` stops the job.
    """
    known = F.col(replicate).cast("int").between(1, count)
    idx = F.when(known, F.col(replicate).cast("int") - 1).otherwise(
        F.raise_error(F.concat(F.lit(f"replicate outside 1 to {count}: "), F.col(replicate).cast("string"))))
    packed = (
        weights
        .groupBy(quoted(id_col).alias(id_col))
        .agg(F.map_from_entries(F.collect_list(F.struct(idx, F.col(weight).cast("double")))).alias("__m"))
        .select(id_col, F.transform(F.sequence(F.lit(0), F.lit(count - 1)),
                                    lambda i: F.col("__m")[i]).alias(name))
    )
    return sample.join(packed, on=id_col, how="left")


# ---------------------------------------------------------------- variance

def replicate_variance(rep_est: DataFrame, keys: Sequence[str], values: Sequence[str], design: Design,
                       suffixes: tuple[str, str, str] = ("_se", "_lwr", "_upr"),
                       carry: Sequence[str] = ()) -> DataFrame:
    """From per-replicate estimates to estimate, SE and normal bounds per key.

    ``rep_est`` has ``keys``, REP (0 = full sample) and the ``values``.  The SE
    is null when the full-sample value is null or when any replicate has no
    estimate (a replicate with no weight in the group), rather than averaging
    over fewer replicates.  Deviations are subtracted before squaring.
    ``carry`` columns are passed through from the full-sample rows.
    """
    keys = list(keys)
    part = ", ".join(ident(k) for k in keys) if keys else "0"
    full = [f"max(CASE WHEN {REP} = 0 THEN {ident(v)} END) OVER (PARTITION BY {part}) AS __full{i}"
            for i, v in enumerate(values)]
    staged = rep_est.selectExpr(*[ident(k) for k in keys], REP, *[ident(v) for v in values],
                                *[ident(c) for c in carry], *full)
    aggs = [f"max(CASE WHEN {REP} = 0 THEN {ident(c)} END) AS {ident(c)}" for c in carry]
    for i, v in enumerate(values):
        x = ident(v)
        aggs += [
            f"max(CASE WHEN {REP} = 0 THEN {x} END) AS {x}",
            f"sum(CASE WHEN {REP} > 0 THEN ({x} - __full{i}) * ({x} - __full{i}) END) AS __ss{i}",
            f"count(CASE WHEN {REP} > 0 THEN {x} END) AS __nr{i}",
        ]
    grouped = _aggregate(staged, keys, aggs)
    z, scale, R = repr(design.z), repr(design.scale), design.R
    se_s, lo_s, hi_s = suffixes
    out = [ident(k) for k in keys] + [ident(c) for c in carry]
    for i, v in enumerate(values):
        x = ident(v)
        se = f"(CASE WHEN __nr{i} = {R} THEN sqrt(__ss{i} * {scale}) END)"
        out += [x, f"{se} AS {ident(v + se_s)}", f"{x} - {z} * {se} AS {ident(v + lo_s)}",
                f"{x} + {z} * {se} AS {ident(v + hi_s)}"]
    return grouped.selectExpr(*out)


# ---------------------------------------------------------------- statistics per replicate

def _as_number(df: DataFrame, v: str) -> str:
    """SQL text of a numeric or true/false variable as a double; other types are rejected."""
    dt = df.schema[v].dataType
    if isinstance(dt, (T.BooleanType, T.NumericType)):
        return f"CAST({ident(v)} AS DOUBLE)"
    raise TypeError(f"{v} has type {dt.simpleString()}; a mean needs a numeric or true/false variable")


def replicate_mean_sums(df: DataFrame, design: Design, variables: Sequence[str], by: Sequence[str] = (),
                        size: str | Column | None = None, na: str = "propagate",
                        count_name: str | None = None) -> DataFrame:
    """Additive sums behind weighted means, per group and replicate 0..R.

    For variable ``i``: ``__num{i}`` = Σ x·s·w, ``__den{i}`` = Σ s·w and
    ``__nul{i}`` the number of null x; ``__sw`` = Σ s·w and ``__nulw`` counts null weights.  Sums of
    disjoint groups add up, so a caller may aggregate by fine integer codes
    and regroup the small result by labels (:func:`regroup_sums`).
    """
    if na not in ("propagate", "drop"):
        raise ValueError("na must be 'propagate' or 'drop'")
    by = list(by)
    xs = [_as_number(df, v) for v in variables]
    df, size_sql = _size_sql(df, size)
    rows = df.selectExpr(*[ident(k) for k in by], *[f"{x} AS __x{i}" for i, x in enumerate(xs)],
                         *([f"{size_sql} AS __s"] if size_sql else []),
                         f"posexplode({design.weight_array_sql()}) AS ({REP}, {WT})")
    w = f"({WT} * __s)" if size_sql else WT
    aggs = []
    for i in range(len(xs)):
        den = f"sum(CASE WHEN __x{i} IS NOT NULL THEN {w} END)" if na == "drop" else f"sum({w})"
        aggs += [f"sum(__x{i} * {w}) AS __num{i}", f"{den} AS __den{i}", f"count_if(__x{i} IS NULL) AS __nul{i}"]
    aggs += [f"sum({w}) AS __sw", f"count_if({w} IS NULL) AS __nulw"]
    if count_name:
        aggs.append(f"count(1) AS {ident(count_name)}")
    return _aggregate(rows, [*by, REP], aggs)


def regroup_sums(sums: DataFrame, by: Sequence[str], extra: Sequence[str] = (),
                 counts: Sequence[str] = ()) -> DataFrame:
    """Add up replicate sums over new group keys (for example labels joined onto codes).

    The additive columns are the ``__``-prefixed sums plus ``counts``; other
    columns (such as the codes that were relabelled) are dropped.
    """
    keys = set(by) | set(extra) | {REP}
    additive = [c for c in sums.columns if c.startswith("__") and c not in keys] + list(counts)
    return _aggregate(sums, [*by, *extra, REP], [f"sum({ident(c)}) AS {ident(c)}" for c in additive])


def means_from_sums(sums: DataFrame, variables: Sequence[str], by: Sequence[str] = (), na: str = "propagate",
                    count_name: str | None = None) -> DataFrame:
    """θ_r of each weighted mean from :func:`replicate_mean_sums` (null on null values or weights)."""
    vals = [ident(count_name)] if count_name else []
    for i, v in enumerate(variables):
        theta = f"CASE WHEN __nulw = 0 THEN try_divide(__num{i}, __den{i}) END"
        if na == "propagate":
            theta = f"CASE WHEN __nul{i} = 0 THEN {theta} END"
        vals.append(f"{theta} AS {ident(v)}")
    return sums.selectExpr(*[ident(k) for k in by], REP, *vals)


def replicate_means(df: DataFrame, design: Design, variables: Sequence[str], by: Sequence[str] = (),
                    size: str | Column | None = None, na: str = "propagate",
                    count_name: str | None = None) -> DataFrame:
    """θ_r of the weighted mean Σ x·s·w / Σ s·w for each variable, per group and replicate.

    ``na="propagate"`` (the default) makes a group's mean null when any of its
    values is null; ``na="drop"`` leaves such rows out of both sums.
    ``count_name`` adds the number of sample rows of each group.
    """
    sums = replicate_mean_sums(df, design, variables, by, size=size, na=na, count_name=count_name)
    return means_from_sums(sums, variables, by, na=na, count_name=count_name)


def replicate_totals(df: DataFrame, design: Design, by: Sequence[str] = (), variable: str | None = None,
                     name: str = "total", count_name: str | None = None) -> DataFrame:
    """θ_r of a weighted total: Σ w (a population count) or Σ x·w, per group and replicate."""
    rows = replicate_rows(df, design, list(by) + ([variable] if variable else []))
    x = f"CAST({ident(variable)} AS DOUBLE)" if variable else None
    stat = f"sum({WT} * {x})" if x else f"sum({WT})"
    nulls = f"count_if({WT} IS NULL)" + (f" + count_if({x} IS NULL)" if x else "")
    aggs = [f"CASE WHEN {nulls} = 0 THEN {stat} END AS {ident(name)}"]
    if count_name:
        aggs.append(f"count(1) AS {ident(count_name)}")
    return _aggregate(rows, [*by, REP], aggs)


def replicate_level_sums(df: DataFrame, design: Design, variable: str, by: Sequence[str] = (),
                         size: str | Column | None = None) -> DataFrame:
    """Additive weight sums per group, level and replicate: ``__sw`` and the null-weight count ``__nulw``."""
    rows = replicate_rows(df, design, list(by) + [variable], size=size)
    return _aggregate(rows, [*by, variable, REP], [f"sum({WT}) AS __sw", f"count_if({WT} IS NULL) AS __nulw"])


def shares_from_sums(sums: DataFrame, variable: str, by: Sequence[str] = (), within: Sequence[str] | None = None,
                     name: str = "p") -> DataFrame:
    """θ_r of each level's share of its ``within`` group (default ``by``) from level sums."""
    by = list(by)
    within = by if within is None else list(within)
    if not set(within) <= set(by):
        raise ValueError("within must be a subset of by")
    part = ", ".join([*[ident(k) for k in within], REP])
    share = (f"CASE WHEN sum(__nulw) OVER (PARTITION BY {part}) = 0 "
             f"THEN try_divide(__sw, sum(__sw) OVER (PARTITION BY {part})) END AS {ident(name)}")
    return sums.selectExpr(*[ident(k) for k in by], ident(variable), REP, share)


# ---------------------------------------------------------------- estimators

def survey_mean(df: DataFrame, design: Design, variables: str | Sequence[str], by: Sequence[str] = (),
                size: str | Column | None = None, na: str = "propagate",
                count_name: str | None = None, relabel=None, label_by: Sequence[str] | None = None) -> DataFrame:
    """Weighted mean with replicate SE and interval, per group.

    Returns the groups, then for each variable ``v``: ``v``, ``v_se``,
    ``v_lwr``, ``v_upr``.  An empty ``by`` gives a single row.  Many variables
    share one scan and one shuffle.  ``count_name`` adds the group's number of
    rows.

    With ``relabel`` the sample is aggregated by the (fine, cheap) keys ``by``
    and ``relabel`` maps the small per-replicate sums to the reporting keys
    ``label_by`` (for example by joining codebook labels); sums are added up
    per label before the means are taken, which is exact.
    """
    variables = [variables] if isinstance(variables, str) else list(variables)
    _check_columns(df, design, variables, by)
    sums = replicate_mean_sums(df, design, variables, by, size=size, na=na, count_name=count_name)
    keys = list(by)
    if relabel is not None:
        keys = list(label_by or by)
        sums = regroup_sums(relabel(sums), keys, counts=[count_name] if count_name else [])
    reps = means_from_sums(sums, variables, keys, na=na, count_name=count_name)
    return replicate_variance(reps, keys, variables, design, carry=[count_name] if count_name else [])


def survey_proportion(df: DataFrame, design: Design, variable: str, by: Sequence[str] = (),
                      within: Sequence[str] | None = None, size: str | Column | None = None,
                      name: str = "p", relabel=None, label_by: Sequence[str] | None = None,
                      label_level: str | None = None) -> DataFrame:
    """Weighted share of each level of a variable, with SE and unclamped interval.

    Returns the groups, the variable (its levels), ``p``, ``p_se``, ``p_lwr``,
    ``p_upr``.  A level absent from a replicate counts as a share of 0 there.
    ``relabel`` works as in :func:`survey_mean`, mapping the groups to
    ``label_by`` and the level to ``label_level``.
    """
    _check_columns(df, design, [variable], by)
    sums = replicate_level_sums(df, design, variable, by, size=size)
    keys, level = list(by), variable
    if relabel is not None:
        keys, level = list(label_by or by), label_level or variable
        sums = regroup_sums(relabel(sums), keys, extra=[level])
    reps = shares_from_sums(sums, level, keys, within=within, name=name)
    return replicate_variance(reps, keys + [level], [name], design)


def survey_total(df: DataFrame, design: Design, by: Sequence[str] = (), variable: str | None = None,
                 name: str = "total", count_name: str | None = None) -> DataFrame:
    """Weighted total (Σ w, or Σ x·w) with replicate SE and interval, per group."""
    _check_columns(df, design, [variable] if variable else [], by)
    reps = replicate_totals(df, design, by, variable, name, count_name=count_name)
    return replicate_variance(reps, by, [name], design, carry=[count_name] if count_name else [])


def survey_estimate(df: DataFrame, design: Design, variable: str, by: Sequence[str] = (),
                    size: str | Column | None = None) -> DataFrame:
    """Dispatch on the variable's type: mean for numbers and true/false, shares for text.

    Any other type (dates, arrays, maps, ...) is rejected before any data is read.
    """
    if variable not in df.columns:
        raise ValueError(f"variable {variable!r} is not a column")
    dt = df.schema[variable].dataType
    if isinstance(dt, (T.NumericType, T.BooleanType)):
        return survey_mean(df, design, variable, by, size=size)
    if isinstance(dt, T.StringType):
        return survey_proportion(df, design, variable, by, size=size)
    raise TypeError(f"{variable} has type {dt.simpleString()}; expected numeric, boolean or string")


def domain_contrast(df: DataFrame, design: Design, variable: str, domain: str, first: str, second: str,
                    by: Sequence[str] = (), names: tuple[str, str, str] = ("first", "second", "diff")) -> DataFrame:
    """Means of two domains of one sample and their difference, keeping the covariance.

    The difference is taken within every replicate (θ_r = mean_first,r −
    mean_second,r) before the variance, which is what a contrast of two
    domains of the same sample needs; adding the two variances would ignore
    their covariance.  A domain with no rows makes its mean and the difference
    null.
    """
    _check_columns(df, design, [variable, domain], by)
    by = list(by)
    x = _as_number(df, variable)
    rows = replicate_rows(df.selectExpr(*[ident(k) for k in by], f"{x} AS __x", ident(domain), *design.columns()),
                          design, by + ["__x", domain])
    aggs = []
    for tag, level in (("a", first), ("b", second)):
        inside = f"{ident(domain)} = {sql_string(level)}"
        aggs += [
            f"sum(CASE WHEN {inside} THEN __x * {WT} END) AS __num_{tag}",
            f"sum(CASE WHEN {inside} THEN {WT} END) AS __den_{tag}",
            f"count_if({inside} AND (__x IS NULL OR {WT} IS NULL)) AS __nul_{tag}",
        ]
    sums = _aggregate(rows, [*by, REP], aggs)
    ta = "(CASE WHEN __nul_a = 0 THEN try_divide(__num_a, __den_a) END)"
    tb = "(CASE WHEN __nul_b = 0 THEN try_divide(__num_b, __den_b) END)"
    reps = sums.selectExpr(*[ident(k) for k in by], REP, f"{ta} AS {ident(names[0])}",
                           f"{tb} AS {ident(names[1])}", f"{ta} - {tb} AS {ident(names[2])}")
    return replicate_variance(reps, by, list(names), design)


# ---------------------------------------------------------------- after estimation

def normal_interval(est: str, se: str, level: float = 0.95, lwr: str | None = None, upr: str | None = None):
    """Columns ``est ∓ z·se`` for any confidence level."""
    z = repr(critical_value(level))
    return [F.expr(f"{ident(est)} - {z} * {ident(se)} AS {ident(lwr or est + '_lwr')}"),
            F.expr(f"{ident(est)} + {z} * {ident(se)} AS {ident(upr or est + '_upr')}")]


def wave_difference(est: DataFrame, by: Sequence[str], wave: str, earlier, later, value: str, se: str,
                    scale: float = 1.0, level: float = 0.95,
                    names: tuple[str, str, str, str] = ("diff", "se", "lwr", "upr")) -> DataFrame:
    """Later-minus-earlier change of independent samples: d = θ_later − θ_earlier.

    ``se(d) = √(se_later² + se_earlier²)``, both times ``scale`` (100 for
    percentage points).  One row per group present in either wave; if a wave
    lacks the group the change is null.  A conditional aggregate per wave
    replaces any dependence on row order.
    """
    w, v, s_ = ident(wave), ident(value), ident(se)
    lat, ear = repr(later), repr(earlier)
    g = _aggregate(est, list(by), [
        f"max(CASE WHEN {w} = {lat} THEN {v} END) AS __vl", f"max(CASE WHEN {w} = {ear} THEN {v} END) AS __ve",
        f"max(CASE WHEN {w} = {lat} THEN {s_} END) AS __sl", f"max(CASE WHEN {w} = {ear} THEN {s_} END) AS __se",
        f"count_if({w} = {lat}) AS __nl", f"count_if({w} = {ear}) AS __ne",
    ])
    both = "__nl > 0 AND __ne > 0"
    d = f"(CASE WHEN {both} THEN (__vl - __ve) * {float(scale)!r} END)"
    sd = f"(CASE WHEN {both} THEN sqrt(__sl * __sl + __se * __se) * {float(scale)!r} END)"
    z = repr(critical_value(level))
    return g.selectExpr(*[ident(k) for k in by], f"{d} AS {ident(names[0])}", f"{sd} AS {ident(names[1])}",
                        f"{d} - {z} * {sd} AS {ident(names[2])}", f"{d} + {z} * {sd} AS {ident(names[3])}")


def clamp_interval(df: DataFrame, lwr: str, upr: str, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Clamp bounds into [lo, hi]; a null bound stays null."""
    lo_, hi_ = ident(lwr), ident(upr)
    return df.withColumns({
        lwr: F.expr(f"CASE WHEN {lo_} IS NOT NULL THEN greatest({lo_}, {float(lo)!r}) END"),
        upr: F.expr(f"CASE WHEN {hi_} IS NOT NULL THEN least({hi_}, {float(hi)!r}) END"),
    })


def _check_columns(df: DataFrame, design: Design, variables: Sequence[str], by: Sequence[str]) -> None:
    have = set(df.columns)
    need = list(variables) + list(by) + design.columns()
    missing = [c for c in need if c not in have]
    if missing:
        raise ValueError(f"columns not in the sample: {missing}")
    if len(set(variables)) != len(list(variables)):
        raise ValueError("variables repeat")
    if set(variables) & set(by):
        raise ValueError("a variable cannot also be a group key")
