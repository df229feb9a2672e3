"""Independent DuckDB SQL reference queries for the weighted sample jobs."""

_USABLE = (
    "SELECT * FROM weighted_sample WHERE isfinite(val) AND isfinite(wgt) AND wgt > 0"
)

QUANTILE_CUTS = """
WITH sorted AS (
    SELECT val, row_number() OVER (ORDER BY val) - 1 AS place FROM weighted_sample WHERE isfinite(val)
), cuts AS (
    SELECT i::INT AS cut_no, ((SELECT count(*) FROM sorted) - 1) * i / 100 AS place
    FROM range(1, 101) t(i)
)
SELECT cut_no, lo.val + (hi.val - lo.val) * (cuts.place - lo.place) AS cut_value
FROM cuts
JOIN sorted lo ON lo.place = floor(cuts.place)
JOIN sorted hi ON hi.place = ceil(cuts.place)
"""

RUNNING_WEIGHT = f"""
SELECT obs_id, val, wgt,
       sum(wgt) OVER (ORDER BY val, obs_id) AS cum_weight,
       cum_weight / sum(wgt) OVER () AS cum_share
FROM ({_USABLE})
"""

WEIGHTED_BUCKET_MEANS = f"""
WITH buckets AS (
    SELECT i::INT AS bucket, (SELECT sum(wgt) FROM ({_USABLE})) / 100 AS width FROM range(1, 101) t(i)
)
SELECT bucket,
       sum(val * (least(cum_weight, bucket * width) - greatest(cum_weight - wgt, (bucket - 1) * width))
           / width) AS bucket_mean,
       (SELECT sum(val * wgt) / sum(wgt) FROM ({_USABLE})) AS overall_mean
FROM buckets
JOIN ({RUNNING_WEIGHT}) ON cum_weight > (bucket - 1) * width AND cum_weight - wgt < bucket * width
GROUP BY bucket
"""

WEIGHTED_BUCKET_MEDIANS = f"""
SELECT i::INT AS bucket, min(val) AS bucket_median
FROM range(1, 101) t(i) JOIN ({RUNNING_WEIGHT}) ON cum_share >= (i - 0.5) / 100
GROUP BY i
"""
