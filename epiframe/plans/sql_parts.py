"""Reference SQL (DuckDB dialect) fragments shared by the queries' own
reference SQL, which tests run over the same tables to check the Spark jobs."""

# yyyy-M-d text to DATE; NULL when not a real calendar day.
DAY_SQL = ("CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}$') "
           "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")

# NaN to NULL.
NAN_NULL_SQL = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"

# Surrounding Unicode white space removed, lower-cased.
KEY_SQL = ("lower(regexp_replace({c}, '^[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{{85}}\\x{{a0}}"
           "\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]+"
           "|[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}"
           "\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]+$', '', 'g'))")


def day(c: str) -> str:
    return DAY_SQL.format(c=c)


def nan_null(c: str) -> str:
    return NAN_NULL_SQL.format(c=c)


def key(c: str) -> str:
    return KEY_SQL.format(c=c)


# Located facts of the three report indicators joined to every city whose
# two-decimal point equals the fact's point.
ENRICHED_CTE = f"""
cities AS (
  SELECT round(lat, 2) AS lat2, round(lng, 2) AS lng2, city_id, city, country
  FROM city_points WHERE lat IS NOT NULL AND lng IS NOT NULL),
facts AS (
  SELECT location_key, {day('date')} AS date, latitude, longitude, indicator,
         {nan_null('value')} AS value
  FROM indicator_facts
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    AND indicator IN ('cumulative_confirmed_male', 'cumulative_confirmed_female',
                      'cumulative_persons_fully_vaccinated')),
enriched AS (
  SELECT f.location_key, f.date, f.latitude, f.longitude, f.indicator, f.value,
         c.city_id, c.city, c.country
  FROM facts f LEFT JOIN cities c ON f.latitude = c.lat2 AND f.longitude = c.lng2)
"""
