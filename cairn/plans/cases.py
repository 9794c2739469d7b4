"""County case-count jobs: daily differences of running totals and per-series time-series
statistics (``case_counts``).

A county's series has one row per reported date, so every per-county window
here is bounded by the number of days, not by the data volume.  Series
statistics that need all values (means, autocorrelations, regressions) are
built from additive sums per county, so they are ordinary aggregates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.functions.timefn import us_holidays
from cairn.operators.window import rolling_stats
from cairn.session import read_table
from cairn.sources import tables

KEY = ["state", "county"]


def _by_date() -> Window:
    return Window.partitionBy(*KEY).orderBy("date")


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_counts")


# ---------------------------------------------------------------- daily new
DAILY_NEW_COLUMNS = {
    "tot_cases": "cumulative cases on the county's newest reported date",
    "new_cases": "cases minus cases of the previous reported date; null for the oldest",
    "new_deaths": "deaths minus deaths of the previous reported date",
}

DAILY_NEW_SQL = """
WITH d AS (SELECT DISTINCT * FROM case_counts)
SELECT state, county, date,
       last_value(cases) OVER (PARTITION BY state, county ORDER BY date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS tot_cases,
       cases - lag(cases) OVER w AS new_cases, cases,
       deaths - lag(deaths) OVER w AS new_deaths, deaths
FROM d WINDOW w AS (PARTITION BY state, county ORDER BY date)
"""

# Positions of reported values after the oldest (null) row is dropped.
SERIES_SQL = "WITH n AS (" + DAILY_NEW_SQL + """),
s AS (SELECT state, county, date, new_cases AS value,
             row_number() OVER (PARTITION BY state, county ORDER BY date) AS pos
      FROM n WHERE new_cases IS NOT NULL)
"""


def daily_new_frame(counts: DataFrame) -> DataFrame:
    d = counts.distinct()
    newest = Window.partitionBy(*KEY).orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return d.select(
        "state", "county", "date", F.last("cases").over(newest).alias("tot_cases"),
        (F.col("cases") - F.lag("cases").over(_by_date())).alias("new_cases"), "cases",
        (F.col("deaths") - F.lag("deaths").over(_by_date())).alias("new_deaths"), "deaths")


def case_daily_new(spark: SparkSession, data_dir: str, view: str = "case_daily_new_view",
                   table: str = "case_daily_new") -> DataFrame:
    """Daily new cases and deaths per county, published as a view and a described table."""
    out = daily_new_frame(_counts(spark, data_dir))
    tables.publish_view(out, view)
    return tables.materialize(out, table, comments=DAILY_NEW_COLUMNS)


def series(counts: DataFrame) -> DataFrame:
    """(state, county, date, value, pos): new cases on reported dates, oldest row dropped."""
    s = daily_new_frame(counts).filter(F.col("new_cases").isNotNull())
    return s.select(*KEY, "date", F.col("new_cases").alias("value"),
                    F.row_number().over(_by_date()).alias("pos"))


# ------------------------------------------------------------ latest totals
LATEST_TOTALS_SQL = "WITH n AS (" + DAILY_NEW_SQL + """)
SELECT state, county, date, new_cases, cases AS tot_cases, new_deaths, deaths AS tot_deaths
FROM n QUALIFY row_number() OVER (PARTITION BY state, county ORDER BY date DESC) = 1
"""


def case_latest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest report per county with its last daily change."""
    n = daily_new_frame(_counts(spark, data_dir))
    best = n.groupBy(*KEY).agg(F.max_by(F.struct("date", "new_cases", "cases", "new_deaths", "deaths"),
                                        "date").alias("r"))
    return best.select(*KEY, "r.date", "r.new_cases", F.col("r.cases").alias("tot_cases"),
                       "r.new_deaths", F.col("r.deaths").alias("tot_deaths"))


# ---------------------------------------------------------- rolling examples
ROLLING_EXAMPLES_SQL = SERIES_SQL + """,
e AS (SELECT state, county, date AS label_date,
             list(value) OVER (PARTITION BY state, county ORDER BY pos ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS features,
             list(value) OVER (PARTITION BY state, county ORDER BY pos ROWS BETWEEN CURRENT ROW AND CURRENT ROW) AS labels
      FROM s)
SELECT * FROM e WHERE len(features) = 3 AND len(labels) = 1
"""


def rolling_examples_frame(s: DataFrame, size: int = 3, offset: int = 1, n: int = 1) -> DataFrame:
    """Windows of ``size`` past values ending ``offset`` steps before the label, and ``n`` labels.

    Only complete windows are kept.
    """
    w = Window.partitionBy(*KEY).orderBy("pos")
    feats = F.collect_list("value").over(w.rowsBetween(-(offset + size - 1), -offset))
    labels = F.collect_list("value").over(w.rowsBetween(0, n - 1))
    out = s.select(*KEY, F.col("date").alias("label_date"), feats.alias("features"),
                   labels.alias("labels"))
    return out.filter((F.size("features") == size) & (F.size("labels") == n))


def case_rolling_examples(spark: SparkSession, data_dir: str, size: int = 3, offset: int = 1,
                          n: int = 1) -> DataFrame:
    """Forecasting examples: past windows of new cases and the values that follow."""
    return rolling_examples_frame(series(_counts(spark, data_dir)), size, offset, n)


# ---------------------------------------------------------- window features
def _percentile(sorted_arr: Column, p: float) -> Column:
    """Linear interpolation between closest ranks over a sorted array (1-based indexing)."""
    n = F.size(sorted_arr)
    h = (n - 1) * F.lit(p)
    lo = F.floor(h).cast("int")
    frac = h - lo
    a = F.element_at(sorted_arr, lo + 1)
    b = F.element_at(sorted_arr, F.least(lo + 2, n))
    return a + frac * (b - a)


WINDOW_FEATURES_SQL = SERIES_SQL + """,
e AS (SELECT state, county, date AS label_date,
             list(value::DOUBLE) OVER (PARTITION BY state, county ORDER BY pos ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS f
      FROM s)
SELECT state, county, label_date, list_avg(f) AS mean, list_stddev_samp(f) AS sd, list_min(f) AS min,
       list_max(f) AS max, list_aggregate(f, 'quantile_cont', 0.1) AS p10,
       list_aggregate(f, 'quantile_cont', 0.3) AS p30, list_aggregate(f, 'quantile_cont', 0.5) AS p50,
       list_aggregate(f, 'quantile_cont', 0.7) AS p70, list_aggregate(f, 'quantile_cont', 0.9) AS p90,
       CAST(dayofweek(label_date) + 1 AS INTEGER) AS dow, CAST(month(label_date) AS INTEGER) AS month,
       CAST(day(label_date) AS INTEGER) AS dom, CAST(dayofyear(label_date) AS INTEGER) AS doy
FROM e WHERE len(f) = 7
"""


def window_features_frame(examples: DataFrame) -> DataFrame:
    f = F.transform("features", lambda x: x.cast("double"))
    srt = F.array_sort(f)
    n = F.size(f)
    total = F.aggregate(f, F.lit(0.0), lambda acc, x: acc + x)
    mean = total / n
    ss = F.aggregate(f, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    sd = F.when(n > 1, F.sqrt(ss / (n - 1)))
    d = F.col("label_date")
    return examples.select(
        *KEY, "label_date", mean.alias("mean"), sd.alias("sd"), F.array_min(f).alias("min"),
        F.array_max(f).alias("max"),
        *[_percentile(srt, p / 100).alias(f"p{p}") for p in (10, 30, 50, 70, 90)],
        F.dayofweek(d).alias("dow"), F.month(d).alias("month"), F.dayofmonth(d).alias("dom"),
        F.dayofyear(d).alias("doy"))


def case_window_features(spark: SparkSession, data_dir: str, size: int = 7) -> DataFrame:
    """Row-wise statistics and date parts of each 7-value forecasting example."""
    examples = rolling_examples_frame(series(_counts(spark, data_dir)), size=size)
    return window_features_frame(examples)


# ---------------------------------------------------------------- decompose
DECOMPOSE_SQL = SERIES_SQL + """,
c AS (SELECT state, county, COUNT(*) AS n FROM s GROUP BY 1, 2),
t AS (SELECT s.*, CASE WHEN COUNT(*) OVER w = 7 THEN AVG(value) OVER w END AS trend
      FROM s WINDOW w AS (PARTITION BY state, county ORDER BY pos ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
ph AS (SELECT state, county, pos % 7 AS phase, AVG(value - trend) AS pm FROM t GROUP BY 1, 2, 3),
adj AS (SELECT state, county, phase, pm - AVG(pm) OVER (PARTITION BY state, county) AS seasonal FROM ph)
SELECT t.state, t.county, t.date, t.value::DOUBLE AS value, t.trend, adj.seasonal, t.value - t.trend - adj.seasonal AS residual
FROM t JOIN adj ON t.state = adj.state AND t.county = adj.county AND t.pos % 7 = adj.phase
JOIN c ON c.state = t.state AND c.county = t.county WHERE c.n >= 14
"""


def decompose_frame(s: DataFrame, period: int = 7) -> DataFrame:
    """Additive trend (centred moving mean), seasonal (per-phase mean) and residual parts."""
    w = Window.partitionBy(*KEY).orderBy("pos")
    half = period // 2
    if period % 2:
        win = w.rowsBetween(-half, half)
        trend = F.when(F.count("value").over(win) == period, F.avg("value").over(win))
    else:
        win = w.rowsBetween(-half, half)
        ends = (F.lag("value", half).over(w) + F.lead("value", half).over(w)) * 0.5
        inner = F.sum("value").over(w.rowsBetween(-half + 1, half - 1))
        trend = F.when(F.count("value").over(win) == period + 1, (inner + ends) / period)
    sized = s.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*KEY)))
    t = sized.filter(F.col("_n") >= 2 * period).withColumn("trend", trend.cast("double"))
    t = t.withColumn("phase", F.col("pos") % period)
    phase_means = t.groupBy(*KEY, "phase").agg(F.avg(F.col("value") - F.col("trend")).alias("_pm"))
    adj = phase_means.withColumn(
        "seasonal", F.col("_pm") - F.avg("_pm").over(Window.partitionBy(*KEY)))
    out = t.join(adj.select(*KEY, "phase", "seasonal"), [*KEY, "phase"])
    return out.select(*KEY, "date", F.col("value").cast("double").alias("value"), "trend", "seasonal",
                      (F.col("value") - F.col("trend") - F.col("seasonal")).alias("residual"))


def case_decompose(spark: SparkSession, data_dir: str, period: int = 7) -> DataFrame:
    """Per county, additive decomposition of the new-case series."""
    return decompose_frame(series(_counts(spark, data_dir)), period)


# ---------------------------------------------------------- autocorrelation
AUTOCORRELATION_SQL = SERIES_SQL + """,
m AS (SELECT state, county, AVG(value) AS mu, COUNT(*) AS n FROM s GROUP BY 1, 2),
dev AS (SELECT s.state, s.county, s.pos, s.value - m.mu AS d, m.n FROM s JOIN m USING (state, county)),
den AS (SELECT state, county, SUM(d * d) AS q FROM dev GROUP BY 1, 2),
lags AS (SELECT a.state, a.county, (b.pos - a.pos) AS lag, SUM(a.d * b.d) AS num, ANY_VALUE(a.n) AS n
         FROM dev a JOIN dev b ON a.state = b.state AND a.county = b.county
                               AND b.pos - a.pos BETWEEN 1 AND 20
         GROUP BY 1, 2, 3)
SELECT lags.state, lags.county, CAST(lag AS INTEGER) AS lag,
       CASE WHEN den.q = 0 THEN NULL ELSE num / den.q END AS acf
FROM lags JOIN den USING (state, county) WHERE lag <= n - 1
"""


def autocorrelation_frame(s: DataFrame, max_lag: int = 20) -> DataFrame:
    """r_k per series for k = 1..min(max_lag, n - 1), from lag columns in one window pass."""
    w = Window.partitionBy(*KEY).orderBy("pos")
    whole = Window.partitionBy(*KEY)
    d = s.withColumn("_d", F.col("value") - F.avg("value").over(whole))
    d = d.select(*KEY, "_d", *[F.lag("_d", k).over(w).alias(f"_l{k}") for k in range(1, max_lag + 1)])
    sums = d.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("_d") * F.col("_d")).alias("_q"),
        *[F.sum(F.col("_d") * F.col(f"_l{k}")).alias(f"_s{k}") for k in range(1, max_lag + 1)])
    pairs = F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"_s{k}").alias("num"))
                      for k in range(1, max_lag + 1)])
    long = sums.select(*KEY, "_n", "_q", F.inline(pairs))
    long = long.filter(F.col("lag") <= F.col("_n") - 1)
    acf = F.when(F.col("_q") != 0, F.col("num") / F.col("_q"))
    return long.select(*KEY, F.col("lag").cast("int"), acf.alias("acf"))


def case_autocorrelation(spark: SparkSession, data_dir: str, max_lag: int = 20) -> DataFrame:
    """Autocorrelation of each county series at lags 1 to ``max_lag``."""
    return autocorrelation_frame(series(_counts(spark, data_dir)), max_lag)


# ------------------------------------------------------------- autoregress
def _yule_walker(batches, p: int):
    for pdf in batches:
        phis, forecasts = [], []
        for r, mu, last in zip(pdf["r"], pdf["mu"], pdf["last"]):
            r = [1.0] + [np.nan if v is None else float(v) for v in r]
            R = np.array([[r[abs(i - j)] for j in range(p)] for i in range(p)])
            rhs = np.array(r[1:p + 1])
            try:
                if not np.all(np.isfinite(R)) or not np.all(np.isfinite(rhs)):
                    raise np.linalg.LinAlgError
                phi = np.linalg.solve(R, rhs)
                recent = list(last)[::-1]  # x_n, x_{n-1}, ...
                fc = float(mu + sum(phi[i] * (recent[i] - mu) for i in range(p)))
                phis.append([float(v) for v in phi])
                forecasts.append(fc)
            except np.linalg.LinAlgError:
                phis.append(None)
                forecasts.append(None)
        yield pd.DataFrame({"state": pdf["state"], "county": pdf["county"], "phi": phis,
                            "forecast": forecasts})


def autoregress_frame(s: DataFrame, p: int = 3) -> DataFrame:
    """Per series AR(p) by Yule-Walker and a one-step forecast.

    Spark computes the autocorrelations, mean and last ``p`` values per
    series (one small row each); the p×p solve runs on those rows in
    ``mapInPandas`` without another shuffle.
    """
    acf = autocorrelation_frame(s, max_lag=p)
    r = acf.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("lag", "acf"))).alias("_r"))
    w = Window.partitionBy(*KEY).orderBy(F.desc("pos"))
    tail = (s.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= p)
             .groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("_t"),
                                F.max("pos").alias("_n")))
    stats = s.groupBy(*KEY).agg(F.avg("value").alias("mu"))
    rows = (stats.join(tail, KEY).join(r, KEY).filter(F.col("_n") > 2 * p)
                 .select(*KEY, "mu", F.transform("_r", lambda x: x["acf"]).alias("r"),
                         F.transform("_t", lambda x: x["value"].cast("double")).alias("last")))
    schema = "state string, county string, phi array<double>, forecast double"
    return rows.mapInPandas(lambda it: _yule_walker(it, p), schema)


def case_autoregress(spark: SparkSession, data_dir: str, p: int = 3) -> DataFrame:
    """Per-county AR(p) coefficients and a one-step forecast of new cases."""
    return autoregress_frame(series(_counts(spark, data_dir)), p)


# ----------------------------------------------------------- weekly returns
WEEKLY_LOG_RETURNS_SQL = "WITH n AS (" + DAILY_NEW_SQL + """),
w AS (SELECT state, county, CAST(date + ((7 - isodow(date)) % 7) * INTERVAL 1 DAY AS DATE) AS week_end,
             AVG(new_cases) AS weekly_mean FROM n GROUP BY 1, 2, 3 HAVING COUNT(new_cases) > 0)
SELECT state, county, week_end, weekly_mean,
       CASE WHEN weekly_mean > 0 AND lag(weekly_mean) OVER (PARTITION BY state, county ORDER BY week_end) > 0
            THEN ln(weekly_mean) - ln(lag(weekly_mean) OVER (PARTITION BY state, county ORDER BY week_end)) END AS log_return
FROM w
"""


def case_weekly_log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly means of new cases (weeks ending Sunday) and their log differences."""
    n = daily_new_frame(_counts(spark, data_dir))
    week_end = F.next_day(F.date_sub("date", 1), "Sun")
    weekly = (n.groupBy(*KEY, week_end.alias("week_end"))
               .agg(F.avg("new_cases").alias("weekly_mean"))
               .filter(F.col("weekly_mean").isNotNull()))
    prev = F.lag("weekly_mean").over(Window.partitionBy(*KEY).orderBy("week_end"))
    ret = F.when((F.col("weekly_mean") > 0) & (prev > 0), F.ln("weekly_mean") - F.ln(prev))
    return weekly.select(*KEY, "week_end", "weekly_mean", ret.alias("log_return"))


# -------------------------------------------------------------- stationarity
STATIONARITY_SQL = SERIES_SQL + """,
l AS (SELECT state, county, value - lag(value) OVER w AS dy, lag(value) OVER w AS y1
      FROM s WINDOW w AS (PARTITION BY state, county ORDER BY pos)),
c AS (SELECT state, county, COUNT(*) AS n FROM s GROUP BY 1, 2),
r AS (SELECT state, county, regr_sxx(dy, y1) AS sxx, regr_sxy(dy, y1) AS sxy, regr_syy(dy, y1) AS syy
      FROM l WHERE y1 IS NOT NULL GROUP BY 1, 2)
SELECT c.state, c.county, c.n::BIGINT AS n,
       CASE WHEN sxx = 0 THEN NULL ELSE (sxy / sxx) / sqrt(((syy - sxy * sxy / sxx) / (c.n - 3)) / sxx) END AS adf_stat
FROM c JOIN r USING (state, county) WHERE c.n >= 10
"""


def case_stationarity(spark: SparkSession, data_dir: str, min_n: int = 10) -> DataFrame:
    """Dickey-Fuller statistic (lag order 0) per county series, from regression sums."""
    s = series(_counts(spark, data_dir))
    w = Window.partitionBy(*KEY).orderBy("pos")
    y1 = F.lag("value").over(w)
    l = s.select(*KEY, (F.col("value") - y1).alias("dy"), y1.alias("y1"))
    sums = (l.filter(F.col("y1").isNotNull()).groupBy(*KEY).agg(
        (F.count(F.lit(1)) + 1).alias("n"), F.regr_sxx("dy", "y1").alias("sxx"),
        F.regr_sxy("dy", "y1").alias("sxy"), F.regr_syy("dy", "y1").alias("syy")))
    g = F.col("sxy") / F.col("sxx")
    s2 = (F.col("syy") - F.col("sxy") * g) / (F.col("n") - 3)
    stat = F.when(F.col("sxx") != 0, g / F.sqrt(s2 / F.col("sxx")))
    return sums.filter(F.col("n") >= min_n).select(*KEY, "n", stat.alias("adf_stat"))


# ------------------------------------------------------------ rolling stats
ROLLING_STATS_SQL = SERIES_SQL + """
SELECT state, county, date, value::DOUBLE AS value,
       CASE WHEN COUNT(value) OVER w = 20 THEN AVG(value) OVER w END AS roll_mean,
       CASE WHEN COUNT(value) OVER w = 20 THEN stddev_samp(value) OVER w END AS roll_sd
FROM s WINDOW w AS (PARTITION BY state, county ORDER BY pos ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""


def case_rolling_stats(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Trailing mean and sample deviation of the last ``n`` new-case values."""
    s = series(_counts(spark, data_dir)).withColumn("value", F.col("value").cast("double"))
    out = rolling_stats(s, KEY, ["pos"], "value", n)
    return out.select(*KEY, "date", "value", "roll_mean", "roll_sd")


# ---------------------------------------------------------------- lag trend
LAG_TREND_SQL = SERIES_SQL + """,
m AS (SELECT *, lag(value) OVER w AS prev_value,
             CASE WHEN value > lag(value) OVER w THEN 1 ELSE -1 END AS mv
      FROM s WINDOW w AS (PARTITION BY state, county ORDER BY pos)),
t AS (SELECT *, mv + COALESCE(lag(mv, 1) OVER w, -1) + COALESCE(lag(mv, 2) OVER w, -1) AS tot
      FROM m WINDOW w AS (PARTITION BY state, county ORDER BY pos))
SELECT state, county, date, value, prev_value, CASE WHEN tot > 0 THEN 1 ELSE -1 END AS trend_3 FROM t
"""


def case_lag_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous value and the majority direction of the last three moves."""
    s = series(_counts(spark, data_dir))
    w = Window.partitionBy(*KEY).orderBy("pos")
    prev = F.lag("value").over(w)
    m = s.withColumn("prev_value", prev).withColumn(
        "_mv", F.when(F.col("value") > F.col("prev_value"), 1).otherwise(-1))
    tot = F.col("_mv") + F.coalesce(F.lag("_mv", 1).over(w), F.lit(-1)) + \
        F.coalesce(F.lag("_mv", 2).over(w), F.lit(-1))
    out = m.withColumn("trend_3", F.when(tot > 0, 1).otherwise(-1))
    return out.select(*KEY, "date", "value", "prev_value", "trend_3")


# ---------------------------------------------------------------- holidays
HOLIDAY_FEATURES_SQL = "WITH x AS (" + ROLLING_EXAMPLES_SQL + """),
d AS (SELECT DISTINCT label_date, label_date + CAST(i AS INTEGER) AS day FROM x, range(7) r(i)),
p AS (SELECT label_date, month(day) AS m, day(day) AS n, dayofweek(day) AS w, year(day) AS y FROM d),
h AS (SELECT label_date, COUNT(*) AS n_holidays FROM p
      WHERE (m, n) IN ((1, 1), (7, 4), (11, 11), (12, 25)) OR (m = 6 AND n = 19 AND y >= 2021)
         OR (w = 1 AND ((m IN (1, 2) AND n BETWEEN 15 AND 21) OR (m = 5 AND n >= 25) OR (m = 9 AND n <= 7)
                        OR (m = 10 AND n BETWEEN 8 AND 14)))
         OR (w = 4 AND m = 11 AND n BETWEEN 22 AND 28)
      GROUP BY 1)
SELECT x.*, COALESCE(n_holidays, 0) AS n_holidays FROM x LEFT JOIN h USING (label_date)
"""


def with_holidays(examples: DataFrame, date_col: str, holidays: DataFrame, horizon_days: int = 7,
                  holiday_col: str = "holiday") -> DataFrame:
    """Adds ``n_holidays``: holidays falling in [date, date + horizon).

    Each example is expanded to its ``horizon_days`` days and equi-joined to
    the holiday dates, so no range condition (and no nested-loop join) is
    needed; examples without holidays get 0.
    """
    days = examples.select(date_col).distinct().select(
        date_col, F.explode(F.sequence(F.col(date_col), F.date_add(date_col, horizon_days - 1))).alias("_d"))
    hol = holidays.select(F.col(holiday_col).alias("_d")).distinct()
    counts = days.join(hol, "_d").groupBy(date_col).agg(F.count(F.lit(1)).alias("n_holidays"))
    return (examples.join(counts, date_col, "left").fillna(0, ["n_holidays"])
                    .select(*examples.columns, "n_holidays"))


def holiday_calendar(examples: DataFrame, date_col: str, horizon_days: int = 7) -> DataFrame:
    """``holiday``: the public holidays of every year that the examples or their horizons touch."""
    last = F.date_add(date_col, horizon_days - 1)
    years = examples.select(F.explode(F.sequence(F.year(date_col), F.year(last))).alias("year")).distinct()
    return years.select(F.explode(us_holidays(F.col("year"))).alias("holiday"))


def case_holiday_features(spark: SparkSession, data_dir: str, horizon_days: int = 7) -> DataFrame:
    """Forecasting examples with the number of public holidays in the days from their label on."""
    examples = rolling_examples_frame(series(_counts(spark, data_dir)))
    return with_holidays(examples, "label_date", holiday_calendar(examples, "label_date", horizon_days), horizon_days)
