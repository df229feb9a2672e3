"""Independent DuckDB SQL reference implementations of the housing jobs.

DuckDB regexes do not support lookarounds, so phrases that would cause false positives are masked
before matching.
"""

_KEY = "mls_num, date_scraped"
_LISTINGS = "(SELECT DISTINCT * FROM listings)"


def _parse_number_sql(text: str, sign_pattern: str = "") -> str:
    padding = r"\s*" if sign_pattern else " *"
    digits = rf"regexp_extract(translate({text}, '$,', ''), '^{padding}({sign_pattern}\d+(\.\d+)?){padding}$', 1)"
    return f"try_cast({digits} AS DOUBLE)"


def _parse_count_sql(text: str) -> str:
    return f"try_cast(trunc({_parse_number_sql(text)}) AS INT)"


def _lookup_sql(name: str, key: str) -> str:
    return f"(SELECT mapped_value FROM value_maps WHERE map_name = '{name}' AND raw_value = {key})"


def _has_mapping_sql(name: str, key: str) -> str:
    return f"EXISTS {_lookup_sql(name, key)}"


def _recode_sql(name: str, key: str, default: str | None = None) -> str:
    return f"CASE WHEN {_has_mapping_sql(name, key)} THEN {_lookup_sql(name, key)} ELSE {default or key} END"


def _category_sql(name: str) -> str:
    return _recode_sql(name, f"nullif(l.{name}, 'Error')") + f" AS {name}"


LISTING_CLEAN = f"""
SELECT {_KEY}, city, {_parse_number_sql("list_price")} AS list_price, {_parse_number_sql("sold_price")} AS sold_price,
       {_parse_count_sql("split_part(l.beds, '+', 1)")} AS beds,
       CASE WHEN contains(l.beds, '+') THEN {_parse_count_sql("split_part(l.beds, '+', 2)")}
            ELSE 0 END AS beds_other,
       {_parse_count_sql("baths")} AS baths,
       CASE WHEN parking = 'no' THEN 0 ELSE {_parse_count_sql("parking")} END AS parking,
       {_parse_count_sql("coalesce(nullif(garage_spaces, 'Error'), '0')")} AS garage_spaces,
       CASE WHEN tax > 100 AND tax < 100000 THEN tax END AS taxes,
       try_cast({_lookup_sql("sqft_range", "l.sqft_range")} AS DOUBLE) AS sqft_range,
       try_cast({_lookup_sql("age", "l.age")} AS DOUBLE) AS age,
       nullif(n_rooms, 0) AS n_rooms, nullif(sqft_calc, 0) AS sqft_calc,
       {", ".join(map(_category_sql, ["home_type", "levels", "heat_type", "heating_fuel"]))},
       (fireplace IS NOT DISTINCT FROM 'Yes')::INT AS fireplace,
       (central_vac IS NOT DISTINCT FROM 'Yes')::INT AS central_vac
FROM (SELECT *, {_parse_number_sql("taxes")} AS tax FROM {_LISTINGS}) l
WHERE {_parse_number_sql("l.sold_price")} < 6500000
"""

LOT_DIMENSIONS = rf"""
SELECT {_KEY}, nullif(try_cast(lot.a AS DOUBLE), 0) * feet AS lot_front,
       nullif(try_cast(lot.b AS DOUBLE), 0) * feet AS lot_depth,
       CASE WHEN lot.a != '' THEN coalesce(nullif(lot.unit, ''), 'feet') END AS lot_unit,
       lot_front * lot_depth AS lot_size
FROM (
    SELECT {_KEY}, regexp_extract(
               lot_size, '^ *(\d+(?:\.\d+)?) *x *(\d+(?:\.\d+)?) *(feet|metres|acres)? *$',
               ['a', 'b', 'unit']
           ) AS lot,
           CASE WHEN contains(lot_size, 'metres') THEN 3.28084 ELSE 1 END AS feet
    FROM {_LISTINGS}
)
"""

_AREA_AMOUNTS = (
    "median_age median_income pop_density total_owners total_renters total_pop".split()
)

DEMOGRAPHICS_CLEAN = rf"""
SELECT mls_num,
       CASE WHEN regexp_matches(sold, '(^|[/ ])\d\d\d\d($|-)')
            THEN try_strptime(sold, ['%m/%d/%Y', '%b %d, %Y', '%Y-%m-%d'])::DATE END AS sold_date,
       {", ".join(f"{_parse_number_sql(name, '-?')} AS {name}" for name in _AREA_AMOUNTS)},
       CASE WHEN len(shares) = 2 THEN (shares[1] + 0 * shares[2]) / 100 END AS owner_percentage,
       CASE WHEN len(shares) = 2 THEN (shares[2] + 0 * shares[1]) / 100 END AS renter_percentage,
       {_parse_number_sql("d.total_pop", "-?")} / nullif({_parse_number_sql("d.pop_density", "-?")}, 0) AS region_area
FROM (
    SELECT *, regexp_replace(replace(sold_date, 'SOLD', ''), '^\s+|\s+$', '', 'g') AS sold,
           list_transform(
               string_split(replace(owner_renter_divide, '%', ''), '/'),
               lambda share: {_parse_number_sql("share", "-?")}
           ) AS shares
    FROM (SELECT DISTINCT * FROM demographics)
) d
"""

LISTING_SALE_DATES = f"""
SELECT *, (sold_date - DATE '2020-01-25')::INT AS days_since_outbreak
FROM (
    SELECT {_KEY}, coalesce(d.sold_date, try_cast(date_scraped AS DATE) - 91) AS sold_date,
           d.sold_date IS NULL AS is_estimated
    FROM ({LISTING_CLEAN}) LEFT JOIN ({DEMOGRAPHICS_CLEAN}) d USING (mls_num)
)
"""

_CORRECTABLE = ["beds", "beds_other", "baths", "garage_spaces", "taxes", "lot_size"]

LISTING_CORRECTIONS = f"""
WITH cells AS (
    SELECT {_KEY}, unnest({_CORRECTABLE}) AS target_column, unnest([{", ".join(_CORRECTABLE)}]) AS x
    FROM ({LISTING_CLEAN}) JOIN ({LOT_DIMENSIONS}) USING ({_KEY})
), fixes AS (
    SELECT * REPLACE (trim(mls_num) AS mls_num) FROM corrections
    WHERE fix_kind IN ('set', 'clear', 'median')
    QUALIFY correction_id = max(correction_id) OVER (PARTITION BY trim(mls_num), target_column)
), fixed AS (
    SELECT {_KEY}, target_column, fix_kind,
           CASE fix_kind WHEN 'set' THEN if(isnan(new_value), NULL, new_value) WHEN 'clear' THEN NULL
                WHEN 'median' THEN median(x) OVER (PARTITION BY target_column) ELSE x END AS y,
           CASE WHEN target_column != 'taxes' OR (y > 100 AND y < 100000) THEN y END AS z
    FROM cells LEFT JOIN fixes USING (mls_num, target_column)
)
SELECT {_KEY},
       {", ".join(f"max(z) FILTER (target_column = '{name}') AS {name}" for name in _CORRECTABLE)},
       count(fix_kind)::INT AS n_corrected
FROM fixed GROUP BY ALL
"""

FLOOR_AREA_OUTLIERS = f"""
SELECT {_KEY}, CASE WHEN x <= upper_limit THEN x END AS sqft_calc,
       coalesce(x > upper_limit, false) AS is_outlier, upper_limit
FROM (
    SELECT *, mean + 3 * avg(abs(x - mean)) OVER () AS upper_limit
    FROM (SELECT {_KEY}, sqft_calc AS x, avg(sqft_calc) OVER () AS mean FROM ({LISTING_CLEAN}))
)
"""


def _overwrite_district_sql(column: str, table: str) -> str:
    known_districts = f"SELECT k.district FROM {table} k WHERE NOT {_has_mapping_sql('district_vague', 'k.district')}"
    district = (
        f"CASE WHEN {column} IN ({known_districts}) THEN {column} ELSE district END"
    )
    return f"SELECT * REPLACE ({district} AS district) FROM {table}"


DISTRICT_REPAIR = rf"""
WITH places AS (
    SELECT DISTINCT mls_num, list_transform(
        string_split(place, ','), lambda field: nullif(regexp_replace(field, '^\s+|\s+$', '', 'g'), '')
    ) AS fields
    FROM geocodes
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT isnan(latitude + longitude)
), aliased AS (
    SELECT {_KEY}, fields[3] AS neighborhood, fields[4] AS raw_district, fields[5] AS area,
           {_recode_sql("district_alias", "fields[4]")} AS district
    FROM ({LISTING_CLEAN}) JOIN places USING (mls_num)
),
by_neighborhood AS ({_overwrite_district_sql("neighborhood", "aliased")}),
by_area AS ({_overwrite_district_sql("area", "by_neighborhood")}),
assigned AS (
    SELECT * REPLACE ({_recode_sql("neighborhood_district", "neighborhood", "district")} AS district)
    FROM by_area
), defaulted AS (
    SELECT *, {_has_mapping_sql("district_vague", "district")} AS is_vague
    FROM (
        SELECT * REPLACE (coalesce({_lookup_sql("district_vague", "district")}, district) AS district)
        FROM assigned
    )
), commonest AS (
    SELECT neighborhood, district AS usual FROM defaulted WHERE NOT is_vague AND district IS NOT NULL
    GROUP BY neighborhood, district
    QUALIFY row_number() OVER (PARTITION BY neighborhood ORDER BY count(*) DESC, district) = 1
)
SELECT {_KEY}, neighborhood, raw_district, if(is_vague, usual, d.district) AS district
FROM defaulted d LEFT JOIN commonest USING (neighborhood)
WHERE if(is_vague, usual, d.district) IS NOT NULL
"""


def _flags_sql(source_expr: str, prefix: str, **keywords: str) -> str:
    return ", ".join(
        f"coalesce(contains(lower({source_expr}), '{text}'), false)::INT AS {prefix}_{name}"
        for name, text in keywords.items()
    )


LISTING_KEYWORD_FLAGS = f"""
SELECT {_KEY},
       {_flags_sql("room_names", "room", rec="rec", den="den", media="media/ent", exercise="exercise")},
       {_flags_sql("room_names", "room", mud="mudroom", game="games", breakfast="breakfast")},
       {_flags_sql("basement", "basement", none="none", partfin="part fin")},
       {_flags_sql("regexp_replace(basement, '(part |un)fin', '#', 'g')", "basement", fin="fin")},
       {_flags_sql("basement", "basement", unfin="unfin", wo="w/o", apartment="apartment", full="full")},
       {_flags_sql("basement", "basement", sepentrance="sep entrance", crawl="crawl space", wu="walk-up")},
       {_flags_sql("exterior_type", "exterior", brick="brick", alum="alum", vinyl="vinyl", stone="stone")},
       {_flags_sql("exterior_type", "exterior", wood="wood", metal="metal", stucco="stucco")}
FROM (SELECT *, lower(basement_details) AS basement FROM {_LISTINGS})
"""

# Exclusion patterns: amenities that are only nearby, and matches of "unit" that are not rentals.
_NEARBY = "(close|walk|steps|near|drive|mins|minute|seconds)[^.!]+"
_NOT_RENTED = r"(opport|comm|wall|(ac|a/c|end|inside)-|(ac|a/c|a\.c|a-c|wall|end|inside) )unit|united"

DESCRIPTION_CONTEXT_FLAGS = f"""
SELECT {_KEY},
       (contains(regexp_replace(t, 'pool( table|-size| size|s)', '#', 'g'), 'pool')
        AND NOT regexp_matches(t, '{_NEARBY}pool'))::INT AS desc_pool,
       (contains(t, 'theatre') AND NOT regexp_matches(t, '{_NEARBY}theatre'))::INT AS room_theatre,
       regexp_matches(
           regexp_replace(t, '(builder|blder)''s', '#s', 'g'),
           'buildable|build your|sold as is|builder|blder'
       )::INT AS desc_property_value,
       (contains(t, 'rented') OR contains(regexp_replace(t, '{_NOT_RENTED}', '#', 'g'), 'unit'))::INT
           AS desc_rental_property
FROM (SELECT *, coalesce(lower(description), '') AS t FROM {_LISTINGS})
"""

DESCRIPTION_FLOOR_AREA = rf"""
SELECT {_KEY}, list_sum(list_transform(
           regexp_extract_all(
               regexp_replace(
                   regexp_replace(lower(description), '(ft|foot|feet)(\.? lot)', '#\2', 'g'),
                   'lot [\d,]+', '#', 'g'
               ),
               '([\d,]+) (?:sq|square)\.? ?(?:ft|foot|feet)', 1
           ),
           lambda figure: try_cast(replace(figure, ',', '') AS DOUBLE)
       )) AS sqft_mentioned,
       coalesce(sqft_mentioned, clean.sqft_range) AS sqft_merged
FROM ({LISTING_CLEAN}) clean JOIN {_LISTINGS} USING ({_KEY})
"""

_CONTEXT_FLAGS = (
    "desc_pool",
    "room_theatre",
    "desc_property_value",
    "desc_rental_property",
)


def _corrected_value_sql(name: str) -> str:
    corrections = (
        f"list(new_value ORDER BY fix_id DESC) FILTER (target_column = '{name}')"
    )
    return f"if(len({corrections}) > 0, ({corrections})[1], any_value({name}))"


DESCRIPTION_CORRECTIONS = f"""
WITH fixes AS (
    SELECT fix_id, trim(mls_num) AS mls_num, target_column,
           if(fix_kind = 'set' AND NOT isnan(new_value), new_value, NULL) AS new_value
    FROM description_fixes
    WHERE (target_column IN {_CONTEXT_FLAGS} AND fix_kind = 'set' AND new_value IN (0, 1))
       OR (target_column = 'sqft_merged' AND fix_kind IN ('set', 'clear'))
)
SELECT {_KEY}, {", ".join(f"{_corrected_value_sql(name)}::INT AS {name}" for name in _CONTEXT_FLAGS)},
       {_corrected_value_sql("sqft_merged")} AS sqft_merged, count(DISTINCT target_column)::INT AS n_corrected
FROM ({DESCRIPTION_CONTEXT_FLAGS}) JOIN ({DESCRIPTION_FLOOR_AREA}) USING ({_KEY})
LEFT JOIN fixes USING (mls_num)
GROUP BY {_KEY}
"""

KEYWORD_SENTENCES = rf"""
WITH sentences AS (
    SELECT *, unnest(parts) AS sentence, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT {_KEY}, regexp_extract_all(description, '[^.]*\.|[^.]+') AS parts, unnest([1, 2]) AS reach
        FROM {_LISTINGS}
    )
), hits AS (
    SELECT *, CASE WHEN sentence ILIKE '%pool%' THEN 1 WHEN sentence ILIKE '%builder%' THEN 2
                   WHEN sentence ILIKE '%kitchen%' THEN 3 END AS first_key,
           array_to_string(parts[greatest(place - reach + 1, 1):place + reach - 1], '') AS excerpt
    FROM sentences WHERE first_key IS NOT NULL
)
SELECT {_KEY}, reach, count(*)::INT AS n_excerpts,
       string_agg(excerpt, '|~*~|' ORDER BY first_key, place) AS excerpts
FROM hits GROUP BY ALL
"""

RENTAL_RATIOS = f"""
SELECT {_KEY}, beds + beds_other AS beds_total,
       CASE WHEN parking < garage_spaces THEN 0 ELSE parking - garage_spaces END AS parking_other,
       desc_rental_property * taxes / nullif(baths, 0) AS rental_taxes_per_unit,
       desc_rental_property * taxes / nullif(beds + beds_other / 2, 0) AS rental_taxes_per_bed,
       desc_rental_property * (beds + beds_other / 2) / nullif(baths, 0) AS rental_beds_per_unit
FROM ({LISTING_CLEAN}) JOIN ({DESCRIPTION_CONTEXT_FLAGS}) USING ({_KEY})
"""

LISTING_ROOM_FEATURES = f"""
WITH counted AS (
    SELECT clean.*, coalesce(lower(basement_details), '') AS basement,
           clean.n_rooms - len(regexp_extract_all(lower(room_names), 'bedroom|master|bathroom'))
               AS other_rooms,
           list_transform(string_split(lower(room_floors), ','), lambda entry: trim(entry)) AS entries,
           list_distinct(list_transform(entries, lambda entry: CASE
               WHEN entry IN ('ground', 'lower') THEN 'main' WHEN entry = 'upper' THEN '2nd'
               WHEN entry NOT IN ('', 'bsmt', 'sub-bsmt', 'in betwn') THEN entry END)) AS named,
           CASE WHEN len(named) = 0 THEN 1 ELSE len(named) END AS floors
    FROM ({LISTING_CLEAN}) clean JOIN {_LISTINGS} USING ({_KEY})
)
SELECT {_KEY},
       coalesce(other_rooms, median(other_rooms) OVER ()) + beds + beds_other + baths
           + (NOT contains(basement, 'none'))::INT + contains(basement, 'and')::INT AS adjusted_n_rooms,
       coalesce(floors, median(floors) OVER ())
           + CASE WHEN list_contains(entries, 'in betwn') THEN 0.25 ELSE 0 END AS n_floors,
       sqft_calc / n_rooms AS mean_room_size,
       mean_room_size * adjusted_n_rooms AS sqft_estimated,
       adjusted_n_rooms / n_floors AS mean_room_floors
FROM counted
"""

DISTRICT_ROOM_FEATURES = f"""
SELECT {_KEY}, district,
       adjusted_n_rooms - avg(adjusted_n_rooms) OVER (PARTITION BY district) AS diff_room,
       list_transform(districts, lambda d: lot_size * (d = district)::INT) AS lot_by_district,
       list_transform(districts, lambda d: adjusted_n_rooms * (d = district)::INT) AS rooms_by_district
FROM (SELECT *, list_sort(list(DISTINCT district) OVER ()) AS districts FROM ({DISTRICT_REPAIR}))
JOIN ({LISTING_ROOM_FEATURES}) USING ({_KEY})
JOIN ({LOT_DIMENSIONS}) USING ({_KEY})
"""

LISTING_COLUMN_PROFILE = f"""
WITH cells AS (
    SELECT *, CASE WHEN column_name NOT IN (
                  'mls_num', 'date_scraped', 'city', 'home_type', 'levels', 'heat_type', 'heating_fuel'
              ) THEN cell::DOUBLE END AS x
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ({LISTING_CLEAN}))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) - count(cell) AS n_missing, count(cell) AS n_present,
       count(DISTINCT cell) AS n_distinct, avg(x) AS mean_value, median(x) AS median_value,
       max(x) AS max_value
FROM cells GROUP BY column_name
"""

LISTING_VALUE_COUNTS = f"""
SELECT column_name, value, count(*) AS n_listings
FROM (
    SELECT clean.home_type, clean.levels, clean.heat_type, clean.heating_fuel,
           basement_details, exterior_type
    FROM ({LISTING_CLEAN}) clean JOIN {_LISTINGS} USING ({_KEY})
) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
"""

FLOOR_AREA_AGREEMENT = f"""
WITH cells AS (
    SELECT {_KEY}, unnest(['sqft_range', 'sqft_calc', 'sqft_estimated']) AS name,
           unnest([sqft_range, kept.sqft_calc, if(is_outlier, NULL, sqft_estimated)]) AS x
    FROM ({LISTING_CLEAN})
    JOIN ({FLOOR_AREA_OUTLIERS}) kept USING ({_KEY})
    JOIN ({LISTING_ROOM_FEATURES}) USING ({_KEY})
)
SELECT a.name AS variable_a, b.name AS variable_b, count(a.x + b.x) AS n_pairs,
       if(isnan(corr(a.x, b.x)), NULL, corr(a.x, b.x)) AS correlation
FROM cells a JOIN cells b USING ({_KEY}) GROUP BY ALL
"""

PRICE_BOX_STATS = f"""
SELECT garage_spaces, count(*) AS n_listings, q[1] AS q1, q[2] AS q2, q[3] AS q3,
       min(sold_price) FILTER (inside) AS whisker_low, max(sold_price) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT *, quantile_cont(sold_price, [0.25, 0.5, 0.75]) OVER (PARTITION BY garage_spaces) AS q,
           sold_price BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM ({LISTING_CLEAN}) WHERE garage_spaces IS NOT NULL
)
GROUP BY ALL
"""

_PREDICTORS = (
    "beds baths parking garage_spaces taxes sqft_range age n_rooms sqft_calc".split()
)

PRICE_TREND_LINES = f"""
SELECT predictor, count(x) AS n_listings,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       if(isnan(corr(y, x)), NULL, pow(corr(y, x), 2)) AS r2
FROM (
    SELECT unnest({_PREDICTORS}) AS predictor, unnest([{", ".join(_PREDICTORS)}]) AS x, sold_price AS y
    FROM ({LISTING_CLEAN})
)
GROUP BY predictor
"""


def _bin(column: str) -> str:
    low = f"min({column}) OVER ()"
    high = f"max({column}) OVER ()"
    return f"least(coalesce(floor(20 * ({column} - {low}) / nullif({high} - {low}, 0)), 0), 19)::INT"


PRICE_LOT_HISTOGRAM = f"""
SELECT *, count(*) AS n_listings
FROM (
    SELECT coalesce(home_type, 'None') AS home_type,
           {_bin("sold_price")} AS price_bin, {_bin("lot_size")} AS lot_bin
    FROM ({LISTING_CLEAN}) JOIN ({LOT_DIMENSIONS}) USING ({_KEY}) WHERE lot_size < 15000
)
GROUP BY ALL
"""

PRICE_ERROR_REPORT = f"""
SELECT city, predictor, count(*) AS n_listings, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       1 - avg(miss * miss) / nullif(var_pop(sold_price), 0) AS r2
FROM (
    SELECT *, unnest(['list_price', 'mean']) AS predictor, sold_price - unnest([list_price, mean]) AS miss
    FROM (SELECT *, avg(sold_price) OVER () AS mean FROM ({LISTING_CLEAN}) WHERE list_price IS NOT NULL)
)
GROUP BY ALL
"""

PRICE_RESIDUAL_PROFILE = f"""
SELECT price_bin, count(*) AS n_listings, min(sold_price) AS min_price, max(sold_price) AS max_price,
       avg(list_price) AS mean_prediction, avg(miss) AS mean_residual,
       avg(abs(miss)) AS mean_abs_residual, stddev_pop(miss) AS std_residual
FROM (
    SELECT *, sold_price - list_price AS miss, rank() OVER (ORDER BY sold_price) - 1 AS below,
           greatest(ceil(10 * below / greatest(count(*) OVER () - 1, 1)) - 1, 0)::INT AS price_bin
    FROM ({LISTING_CLEAN}) WHERE list_price IS NOT NULL
)
GROUP BY price_bin
"""
