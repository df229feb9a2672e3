"""Independent DuckDB SQL reference queries for the passenger jobs."""

_PASSENGERS = """
SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
FROM passengers
"""

SHARED_TICKET_FARES = f"""
SELECT passenger_id, ticket, count(*) OVER holders AS group_size,
       first_value(p.fare) OVER holders / group_size AS fare,
       coalesce(group_size > 1 AND max(parch) OVER holders > 1, false)::INT AS boarded_with_children
FROM ({_PASSENGERS}) p
WINDOW holders AS (
    PARTITION BY ticket, CASE WHEN ticket IS NULL THEN passenger_id END ORDER BY passenger_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
"""

PASSENGER_TEXT_FIELDS = r"""
WITH parsed AS (
    SELECT passenger_id,
           CASE WHEN contains(ticket, ' ') THEN left(ticket, length(ticket) + 1 - instr(reverse(ticket), ' '))
                ELSE regexp_extract(ticket, '^[A-Za-z]*') END AS front,
           nullif(trim(front), '') AS raw_prefix,
           regexp_extract(substr(ticket, length(front) + 1), '^\d*') AS ticket_number,
           nullif(regexp_extract(cabin, '^[\pL\pN]'), '') AS deck_letter,
           try_cast(regexp_extract(cabin, '^[\pL\pN](\d+)$', 1) AS INT) AS cabin_number,
           regexp_extract_all(full_name, ', ([\pL\pN_]+\.)', 1)[-1] AS honorific,
           coalesce(contains(full_name, '('), false)::INT AS maiden_name
    FROM passengers
)
SELECT passenger_id, raw_prefix,
       CASE WHEN p.raw_value IS NULL THEN raw_prefix ELSE p.mapped_value END AS ticket_prefix,
       ticket_number, length(ticket_number)::INT AS ticket_len,
       coalesce(list_position(['1', '2', '3'], ticket_number[1]), 0) AS ticket_first,
       deck_letter,
       coalesce(list_position(['A', 'B', 'C', 'D', 'E', 'F', 'G', 'T'], deck_letter), 0) AS cabin_deck,
       cabin_number,
       CASE WHEN cabin_number < 40 THEN 1 WHEN cabin_number < 80 THEN 2
            WHEN cabin_number < 200 THEN 3 ELSE 0 END AS ship_area,
       coalesce(CASE WHEN t.raw_value IS NULL THEN honorific ELSE t.mapped_value END, 'Other') AS title,
       maiden_name
FROM parsed
LEFT JOIN (FROM value_maps WHERE map_name = 'ticket_prefix') p ON p.raw_value = raw_prefix
LEFT JOIN (FROM value_maps WHERE map_name = 'title') t ON t.raw_value = honorific
"""


def _quintile_sql(column: str) -> str:
    """Return a SQL expression for the zero-based quintile bin of `column`.

    A cut point is below a value if and only if its sorted position precedes the value's first occurrence.
    """
    first_position = f"(rank() OVER (ORDER BY {column} NULLS LAST) - 1)"
    last_position = f"greatest(count({column}) OVER () - 1, 1)"
    bin_index = f"greatest(ceil(5 * {first_position} / {last_position}) - 1, 0)::INT"
    return f"CASE WHEN {column} IS NOT NULL THEN {bin_index} END"


PASSENGER_AGE_FARE_BINS = f"""
SELECT passenger_id, title, adjusted_age, {_quintile_sql("adjusted_age")} AS age_bin,
       fare, {_quintile_sql("fare")} AS fare_bin
FROM (
    SELECT passenger_id, title, shared.fare,
           coalesce(age, median(age) OVER (PARTITION BY title)) AS adjusted_age
    FROM ({_PASSENGERS})
    JOIN ({PASSENGER_TEXT_FIELDS}) USING (passenger_id)
    JOIN ({SHARED_TICKET_FARES}) shared USING (passenger_id)
)
"""

PASSENGER_FEATURES = f"""
SELECT passenger_id, source_file, CASE WHEN source_file = 'train' THEN survived END AS survived,
       pclass, sex, age, embarked, shared.fare, boarded_with_children,
       fields.* EXCLUDE (passenger_id), adjusted_age, age_bin, fare_bin,
       sibsp + parch AS family_size,
       coalesce(sibsp + parch = 0, false)::INT AS is_alone,
       coalesce(shared.fare = 0, false)::INT AS no_fare,
       shared.fare / nullif(age, 0) AS age_fare,
       CASE WHEN pclass IS NOT NULL
            THEN shared.fare - avg(shared.fare) OVER (PARTITION BY pclass, source_file)
       END AS fare_class_diff
FROM ({_PASSENGERS})
JOIN ({PASSENGER_TEXT_FIELDS}) fields USING (passenger_id)
JOIN ({SHARED_TICKET_FARES}) shared USING (passenger_id)
JOIN ({PASSENGER_AGE_FARE_BINS}) USING (passenger_id)
"""

_TRAIN = f"""
SELECT *, nullif(ticket_number[1], '') AS first_digit
FROM ({_PASSENGERS}) JOIN ({PASSENGER_TEXT_FIELDS}) USING (passenger_id) WHERE source_file = 'train'
"""


def _breakdowns_sql(*names: str) -> str:
    """Return SQL that unions `train` once per breakdown, with its one or two columns as strings in `x` and `y`."""
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS breakdown, concat_ws(',', {name}) AS level, survived, fare,
                   {name.split(",")[0]}::VARCHAR AS x, {name.split(",")[-1]}::VARCHAR AS y
            FROM train WHERE x IS NOT NULL AND y IS NOT NULL"""
        for name in names
    )


_TRAITS = _breakdowns_sql(
    *"maiden_name deck_letter sex raw_prefix ticket_len first_digit".split(),
    *"ticket_len,pclass ticket_len,first_digit pclass,first_digit".split(),
)

PASSENGER_EXPLORATION = f"""
WITH train AS ({_TRAIN})
SELECT breakdown, level, count(survived) AS n_labelled, avg(survived) AS survival_rate,
       count(fare) AS n_fares, avg(fare) AS mean_fare
FROM ({_TRAITS}) GROUP BY ALL
"""

_TRAIT_PAIRS = _breakdowns_sql(
    *"deck,sex deck,pclass has_cabin,sex sex,pclass".split(),
    *"age_group,pclass age_group,sex embarked,pclass".split(),
)

SURVIVAL_RATE_INTERVALS = f"""
WITH train AS (
    SELECT *, nullif(cabin[1], '') AS deck, (cabin IS NOT NULL)::INT AS has_cabin,
           CASE WHEN age > 0 AND ceil(age / 20) * 20 <= max(age) OVER ()
                THEN ceil(age / 20)::INT - 1 END AS age_group
    FROM ({_TRAIN}) WHERE survived IS NOT NULL
)
SELECT breakdown, x AS x_value, y AS hue_value, count(*) AS n_passengers,
       avg(survived) AS survival_rate,
       avg(survived) - 1.96 * stddev_samp(survived) / sqrt(count(*)) AS rate_low,
       avg(survived) + 1.96 * stddev_samp(survived) / sqrt(count(*)) AS rate_high
FROM ({_TRAIT_PAIRS}) GROUP BY ALL
"""

TICKET_CROSSTABS = f"""
WITH train AS ({_TRAIN}),
cells AS ({_breakdowns_sql("ticket_len,embarked", "ticket_len,pclass", "first_digit,pclass")})
SELECT breakdown, x AS row_value, y AS col_value, count(level) AS n_passengers
FROM (SELECT DISTINCT breakdown, x FROM cells)
JOIN (SELECT DISTINCT breakdown, y FROM cells) USING (breakdown)
LEFT JOIN cells USING (breakdown, x, y)
GROUP BY ALL
"""

TICKET_PREFIX_RANKING = f"""
SELECT raw_prefix, count(*) AS n_passengers, avg(survived) AS survival_rate,
       row_number() OVER (ORDER BY count(*) DESC, raw_prefix)::INT AS count_position,
       row_number() OVER (ORDER BY avg(survived) DESC NULLS LAST, raw_prefix)::INT AS rate_position
FROM ({_TRAIN}) WHERE raw_prefix IS NOT NULL GROUP BY raw_prefix
"""

SHARED_TICKET_OVERLAP = """
SELECT passenger_id, source_file, ticket,
       count(DISTINCT source_file) OVER (PARTITION BY ticket) > 1 AS in_both_files
FROM passengers WHERE ticket IS NOT NULL QUALIFY count(*) OVER (PARTITION BY ticket) > 1
"""

PASSENGER_CORRELATIONS = f"""
WITH train AS ({_TRAIN}),
cells AS (
    SELECT passenger_id, unnest(['survived', 'pclass', 'age', 'sibsp', 'parch', 'fare']) AS name,
           unnest([survived, pclass, age, sibsp, parch, fare]) AS x
    FROM train
    UNION ALL SELECT passenger_id, 'pclass_' || level, (pclass IS NOT DISTINCT FROM level)::INT
    FROM train JOIN (SELECT DISTINCT pclass AS level FROM train) ON level IS NOT NULL
    UNION ALL SELECT passenger_id, 'embarked_' || level, (embarked IS NOT DISTINCT FROM level)::INT
    FROM train JOIN (SELECT DISTINCT embarked AS level FROM train) ON level IS NOT NULL
)
SELECT a.name AS variable_a, b.name AS variable_b, count(a.x + b.x) AS n_pairs,
       if(isnan(corr(a.x, b.x)), NULL, corr(a.x, b.x)) AS correlation
FROM cells a JOIN cells b USING (passenger_id) GROUP BY ALL
"""

FARE_DENSITY = """
WITH logs AS (
    SELECT unnest(['survived', 'pclass']) AS breakdown, unnest([survived, pclass]) AS level,
           ln(fare) AS x
    FROM passengers WHERE source_file = 'train' AND isfinite(fare) AND fare > 0
), grids AS (
    SELECT breakdown, level, min(x) AS lo, max(x) - min(x) AS width,
           stddev_samp(x) * pow(count(*), -0.2) AS h
    FROM logs GROUP BY ALL HAVING min(x) < max(x)
), points AS (
    SELECT *, lo - width / 2 + point_no * 2 * width / 999 AS log_fare
    FROM (SELECT *, unnest(range(1000))::INT AS point_no FROM grids)
)
SELECT breakdown, level, point_no, log_fare,
       avg(exp(-pow((log_fare - x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM points JOIN logs USING (breakdown, level) GROUP BY ALL
"""

TICKET_LENGTH_EXPLORATION = f"""
WITH holders AS (
    SELECT ticket_len, p.fare, p.survived, p.pclass
    FROM passengers p JOIN ({PASSENGER_TEXT_FIELDS}) USING (passenger_id)
    WHERE p.source_file = 'train' AND ticket_len BETWEEN 4 AND 7
), logs AS (
    SELECT ticket_len, ln(fare) AS x FROM holders WHERE isfinite(fare) AND fare > 0
), points AS (
    SELECT ticket_len, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h,
           min(x) AS lo, max(x) - min(x) AS width, unnest(range(1000))::INT AS point_no
    FROM logs GROUP BY ticket_len HAVING min(x) < max(x)
), curves AS (
    SELECT ticket_len, point_no, n, log_fare, avg(exp(-pow((log_fare - x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS d
    FROM (SELECT *, lo - width / 2 + point_no * 2 * width / 999 AS log_fare FROM points) JOIN logs USING (ticket_len)
    GROUP BY ALL
), rates AS (
    SELECT ticket_len, pclass, count(*) AS n, avg(survived) AS rate, 1.96 * stddev_samp(survived) / sqrt(n) AS margin
    FROM holders WHERE survived IS NOT NULL AND pclass IS NOT NULL GROUP BY ticket_len, pclass
)
SELECT 'fare' AS measure, ticket_len, point_no, n AS n_passengers, log_fare, if(d < 1e-12, 0, d) AS density,
       NULL AS survival_rate, NULL AS rate_low, NULL AS rate_high
FROM curves
UNION ALL
SELECT 'survival', ticket_len, pclass, n, NULL, NULL, rate, rate - margin, rate + margin FROM rates
"""

SURVIVAL_CONFUSION = """
WITH guesses AS (
    SELECT survived, unnest(['female', 'first_class', 'female_or_child']) AS model,
           coalesce(unnest([sex = 'female', pclass = 1, sex = 'female' OR age < 13]), false)::INT AS guess
    FROM passengers WHERE source_file = 'train' AND survived IN (0, 1)
)
SELECT model, actual, predicted,
       count(*) FILTER (survived = actual AND guess = predicted) AS n_passengers,
       avg((survived = guess)::INT) AS accuracy
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM guesses)
GROUP BY ALL
"""


def _one_hot_sql(column: str) -> str:
    categories = f"list_sort(list(DISTINCT coalesce({column}, 'None')) FILTER (is_train) OVER ())"
    return f"list_transform({categories}, lambda level: (level = coalesce({column}, 'None'))::DOUBLE)"


def _standardise_sql(column: str) -> str:
    sum_of_squares = f"var_pop({column}) FILTER (is_train) OVER () * count({column}) FILTER (is_train) OVER ()"
    stddev = f"nullif(sqrt({sum_of_squares} / count(*) FILTER (is_train) OVER ()), 0)"
    return (
        f"coalesce(({column} - avg({column}) FILTER (is_train) OVER ()) / {stddev}, 0)"
    )


def _ordinal_encode_sql(column: str) -> str:
    categories = f"list_sort(list(DISTINCT {column}) FILTER (is_train AND {column} IS NOT NULL) OVER ())"
    return f"coalesce(list_position({categories}, {column}) - 1, 0)"


PASSENGER_DESIGN_MATRIX = f"""
SELECT passenger_id, source_file, {_one_hot_sql("title")} || {_one_hot_sql("embarked")} || [
           {", ".join(map(_standardise_sql, ["family_size", "pclass", "age", "fare", "cabin_deck"]))},
           {_ordinal_encode_sql("sex")}, {_ordinal_encode_sql("boarded_with_children")}
       ] AS features
FROM (SELECT *, source_file = 'train' AS is_train FROM ({PASSENGER_FEATURES}))
"""
