"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is one query over the input tables registered as views under
their own names. Tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations


def _num(cell: str, i: int) -> str:
    """Subfield i (from 0) of a packed cell as a finite double, else null."""
    x = f"try_cast(split_part({cell}, ',', {i + 1}) as double)"
    return f"(case when isfinite({x}) then {x} end)"


TARGET_IATA = "select regexp_replace(icao, '^K', '') from airport_targets"

CARRIER_FLIGHTS_SQL = f"""
select FL_DATE, OP_UNIQUE_CARRIER, ORIGIN, CRS_DEP_TIME, ARR_DELAY, CANCELLED, DIVERTED
from flights
where OP_UNIQUE_CARRIER = 'WN' and ORIGIN in ({TARGET_IATA})
"""

_DEPARTURES = f"""
with c as ({CARRIER_FLIGHTS_SQL}),
d as (
  select *, cast(coalesce(
    case when regexp_full_match(FL_DATE, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
         then try_strptime(FL_DATE, '%Y-%m-%d') end,
    case when regexp_full_match(FL_DATE, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}:\\d{{2}} [AaPp][Mm]')
         then try_strptime(split_part(FL_DATE, ' ', 1), '%m/%d/%Y') end) as date) as fd
  from c
),
t as (
  select *,
    case when fd is null then null
         when CRS_DEP_TIME = 2400 then cast(fd as timestamp) + interval 23 hour + interval 59 minute
         when CRS_DEP_TIME between 0 and 2359 and CRS_DEP_TIME % 100 <= 59
           then cast(fd as timestamp) + to_hours(CRS_DEP_TIME // 100) + to_minutes(CRS_DEP_TIME % 100)
    end as departure
  from d
)
"""

FLIGHT_DEPARTURE_TIMES_SQL = (
    _DEPARTURES
    + """
select ORIGIN, departure, date_trunc('hour', departure) as departure_hour,
       ARR_DELAY, CANCELLED, DIVERTED
from t where departure is not null
"""
)

HOURLY_FLIGHT_OUTCOMES_SQL = (
    _DEPARTURES
    + """
select ORIGIN as airport_code, date_trunc('hour', departure) as timestamp,
       avg(ARR_DELAY) as avg_arr_delay, avg(CANCELLED) as percent_cancelled,
       avg(DIVERTED) as percent_diverted
from t where departure is not null
group by 1, 2
"""
)

MONTHLY_OPERATIONS_SUMMARY_SQL = (
    _DEPARTURES
    + """
select ORIGIN as airport_code, cast(date_trunc('month', departure) as date) as month,
       count(*) as flights, avg(CANCELLED) as cancel_rate, avg(DIVERTED) as divert_rate,
       avg(ARR_DELAY) as mean_arr_delay
from t where departure is not null
group by 1, 2
"""
)

STANDARDIZED_OUTCOMES_SQL = f"""
with h as ({HOURLY_FLIGHT_OUTCOMES_SQL}),
c as (select * from h where avg_arr_delay is not null and percent_cancelled is not null
      and percent_diverted is not null),
s as (select avg(avg_arr_delay) m1, stddev_pop(avg_arr_delay) s1,
             avg(percent_cancelled) m2, stddev_pop(percent_cancelled) s2,
             avg(percent_diverted) m3, stddev_pop(percent_diverted) s3 from c)
select airport_code, timestamp,
  case when s1 = 0 then 0 else (avg_arr_delay - m1) / s1 end as z_arr_delay,
  case when s2 = 0 then 0 else (percent_cancelled - m2) / s2 end as z_cancelled,
  case when s3 = 0 then 0 else (percent_diverted - m3) / s3 end as z_diverted
from c, s
"""

CARRIER_SHARE_BY_AIRPORT_SQL = f"""
select ORIGIN as airport_code, count(*) as all_flights,
       count(*) filter (where OP_UNIQUE_CARRIER = 'WN') as carrier_flights,
       count(*) filter (where OP_UNIQUE_CARRIER = 'WN') / count(*) as share
from flights where ORIGIN in ({TARGET_IATA})
group by 1
"""

AIRPORT_CODE_MAP_SQL = """
select icao, regexp_replace(icao, '^K', '') as iata, time_zone from airport_targets
"""

_PADDED_WBAN = "(case when length(WBAN) >= 5 then WBAN else lpad(WBAN, 5, '0') end)"

STATION_IDS_SQL = f"""
select USAF, WBAN, ICAO, USAF || {_PADDED_WBAN} as station_id from station_history
"""

TARGET_STATIONS_SQL = """
select * from station_history where ICAO in (select icao from airport_targets)
"""

STATION_CATALOG_SQL = f"""
select USAF as usaf, {_PADDED_WBAN} as wban, ICAO as icao, STATION_NAME as station_name,
       USAF || {_PADDED_WBAN} as station_id
from station_history where ICAO in (select icao from airport_targets)
"""

_STATION_YEARS = f"""
with cat as ({STATION_CATALOG_SQL}),
st as (select icao, station_id, min(usaf) as usaf, min(wban) as wban
       from cat group by icao, station_id),
sy as (select icao, station_id, usaf, wban, y.year,
              cast(y.year as varchar) || '/' || station_id || '.csv' as source_path,
              icao || '_' || cast(y.year as varchar) || '.csv' as target
       from st, (values (2022), (2023), (2024)) as y(year))
"""

STATION_YEAR_FILES_SQL = _STATION_YEARS + """
select icao, station_id, year, source_path, target from sy
"""

PENDING_WEATHER_FILES_SQL = _STATION_YEARS + """
select icao, station_id, year, source_path, target from sy
where target not in (select file_name from weather_files)
"""

_FIRST_AVAILABLE = _STATION_YEARS + """,
av as (select * from sy where source_path in (select path from archive_listing)),
ranked as (select *, row_number() over (partition by icao, year order by usaf, wban) as rn,
                  count(distinct station_id) over (partition by icao, year) as candidates
           from av)
"""

FIRST_AVAILABLE_STATION_SQL = _FIRST_AVAILABLE + """
select icao, year, station_id, source_path, candidates from ranked where rn = 1
"""

WEATHER_MANIFEST_SQL = _FIRST_AVAILABLE + """
select icao, year, station_id, source_path, icao || '_' || cast(year as varchar) || '.csv' as target
from ranked
where rn = 1 and icao || '_' || cast(year as varchar) || '.csv' not in (select file_name from weather_files)
"""

FETCH_VOLUME_PLAN_SQL = f"""
with m as ({WEATHER_MANIFEST_SQL})
select m.year, count(*) as files, sum(a.size_bytes) as total_bytes,
       max(a.last_modified) as latest_modified
from m join archive_listing a on m.source_path = a.path
group by 1
"""

_FILE_STATUS = """
with f as (
  select *, list_filter(['DATE', 'TMP', 'WND', 'VIS'], lambda x: not list_contains(header, x)) as miss
  from weather_files
),
st as (
  select file_name, header, split_part(file_name, '_', 1) as airport_code,
    case when header is null or len(miss) > 0 then 'rejected' else 'accepted' end as status,
    case when header is null then 'unreadable'
         when len(miss) > 0 then 'missing:' || array_to_string(miss, ',') end as reason,
    case when header is null then []::varchar[]
         else list_filter(['DEW', 'CIG', 'AA1', 'AW1'], lambda x: not list_contains(header, x)) end
      as missing_optional
  from f
)
"""

WEATHER_FILE_AUDIT_SQL = _FILE_STATUS + """,
n as (select file_name, count(*) as n_reports from weather_reports group by 1)
select st.file_name, airport_code, status, reason, coalesce(n.n_reports, 0) as n_reports,
       missing_optional
from st left join n on st.file_name = n.file_name
"""

_DECODED = _FILE_STATUS + f""",
lines as (
  select r.file_name, split_part(r.file_name, '_', 1) as airport_code, r.DATE,
    case when list_contains(st.header, 'TMP') then r.TMP end as TMP,
    case when list_contains(st.header, 'DEW') then r.DEW end as DEW,
    case when list_contains(st.header, 'WND') then r.WND end as WND,
    case when list_contains(st.header, 'VIS') then r.VIS end as VIS,
    case when list_contains(st.header, 'CIG') then r.CIG end as CIG,
    case when list_contains(st.header, 'AA1') then r.AA1 end as AA1,
    case when list_contains(st.header, 'AW1') then r.AW1 end as AW1
  from weather_reports r join st on r.file_name = st.file_name
  where st.status = 'accepted'
),
raw as (
  select file_name, airport_code, DATE,
    {_num('TMP', 0)} / 10 as t, {_num('DEW', 0)} / 10 as d, {_num('WND', 3)} / 10 as w,
    {_num('VIS', 0)} as v, {_num('CIG', 0)} as c, {_num('AA1', 1)} / 10 as p,
    {_num('AW1', 0)} as code
  from lines
),
decoded as (
  select file_name, airport_code, DATE,
    case when t <= 100 then t end as temp_c,
    case when d <= 100 then d end as dew_point_c,
    case when w <= 100 then w end as wind_speed_ms,
    case when v <= 100000 then v end as visibility_m,
    case when c = 99999 then 30000 else c end as ceiling_m,
    case when p <= 1000 then p else 0 end as precip_depth_mm,
    case when code between 10 and 49 then 1 else 0 end as is_fog,
    case when code between 50 and 69 or code between 80 and 84 then 1 else 0 end as is_rain,
    case when code between 70 and 79 or code between 85 and 89 then 1 else 0 end as is_snow,
    case when code >= 90 then 1 else 0 end as is_thunder
  from raw
)
"""

DECODED_WEATHER_REPORTS_SQL = _DECODED + """
select * from decoded
"""

_MEASURES = (
    "temp_c, dew_point_c, wind_speed_ms, visibility_m, ceiling_m, precip_depth_mm, "
    "is_fog, is_rain, is_snow, is_thunder"
).split(", ")

_MEANS = _DECODED + """,
timed as (
  select *, date_trunc('hour', try_strptime(DATE, '%Y-%m-%dT%H:%M:%S')) as timestamp
  from decoded
  where regexp_full_match(DATE, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}')
),
means as (
  select airport_code, timestamp, """ + ", ".join(
    f"avg({m}) as {m}" for m in _MEASURES
) + """
  from timed where timestamp is not null group by 1, 2
)
"""

HOURLY_WEATHER_MEANS_SQL = _MEANS + """
select * from means
"""

HOURLY_WEATHER_SQL = _MEANS + """
select airport_code, timestamp, """ + ", ".join(
    f"last_value({m} ignore nulls) over (order by airport_code, timestamp "
    f"rows between unbounded preceding and current row) as {m}"
    for m in _MEASURES
) + """
from means
"""

WEATHER_FILL_PER_AIRPORT_SQL = _MEANS + """
select airport_code, timestamp, """ + ", ".join(
    f"last_value({m} ignore nulls) over (partition by airport_code order by timestamp "
    f"rows between unbounded preceding and current row) as {m}"
    for m in _MEASURES
) + """
from means
"""

_LAG_COLUMNS = ["wind_speed_ms", "visibility_m", "precip_depth_mm", "is_thunder", "is_snow"]
_ROLL_COLUMNS = ["wind_speed_ms", "precip_depth_mm", "is_snow", "is_thunder"]

WEATHER_LAG_FEATURES_SQL = f"""
with h as ({HOURLY_WEATHER_SQL}),
k as (select regexp_replace(airport_code, '^K', '') as code, * exclude (airport_code) from h)
select code as airport_code, timestamp, """ + ", ".join(
    f"lag({c}, {n}) over (partition by code order by timestamp) as {c}_lag{n}"
    for c in _LAG_COLUMNS
    for n in (1, 3)
) + """
from k
"""

WEATHER_ROLLING_MEANS_SQL = f"""
with h as ({HOURLY_WEATHER_SQL}),
k as (select regexp_replace(airport_code, '^K', '') as code, * exclude (airport_code) from h)
select code as airport_code, timestamp, """ + ", ".join(
    f"avg({c}) over (partition by code order by timestamp rows between {n - 1} preceding "
    f"and current row) as {c}_roll{n}"
    for c in _ROLL_COLUMNS
    for n in (6, 12)
) + """
from k
"""

CALENDAR_FEATURES_SQL = f"""
with h as ({HOURLY_WEATHER_SQL})
select regexp_replace(airport_code, '^K', '') as airport_code, timestamp,
       hour(timestamp) as hour, month(timestamp) as month, isodow(timestamp) - 1 as day_of_week
from h
"""

_HISTORY_TIME = (
    "case when regexp_full_match(timestamp, "
    "'\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?') "
    "then coalesce(try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S.%f'), "
    "try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S')) end"
)

HISTORY_SEVERITY_BANDS_SQL = """
with g as (
  select timestamp, airport_code, Raw_Prediction,
         (Raw_Prediction + 2) / 10 * 100 as s from score_history
), c as (
  select timestamp, airport_code, Raw_Prediction,
         case when s < 0 then 0 when s > 100 then 100 else s end as gauge from g
)
select *, case when gauge < 30 then 'smooth' when gauge < 70 then 'moderate'
               when gauge is not null then 'severe' end as band
from c
"""

MEAN_SCORE_BY_AIRPORT_SQL = """
with a as (
  select coalesce(airport_code, 'Unknown') as airport_code, avg(Final_Score_0_100) as mean_score,
         count(*) as rows
  from score_history group by 1
)
select *, cast(row_number() over (order by mean_score asc nulls last, airport_code) as integer) as rank
from a
"""

MEAN_SCORE_BY_HOUR_SQL = f"""
with p as (select *, {_HISTORY_TIME} as ts from score_history)
select cast(hour(ts) as integer) as hour, avg(Final_Score_0_100) as mean_score, count(*) as rows
from p where ts is not null group by 1
"""

SCORE_AIRPORTS_SQL = """
with d as (select distinct coalesce(airport_code, 'Unknown') as airport_code from score_history)
select cast(row_number() over (order by airport_code) as integer) as position, airport_code from d
"""

SCORE_PREVIEW_SQL = f"""
with p as (
  select coalesce(airport_code, 'Unknown') as airport_code, {_HISTORY_TIME} as timestamp,
         Raw_Prediction, Final_Score_0_100 from score_history
), o as (
  select * from p where timestamp is not null
  order by airport_code asc nulls last, timestamp asc nulls last,
           Raw_Prediction asc nulls last, Final_Score_0_100 asc nulls last
  limit 1000
)
select cast(row_number() over (order by airport_code asc nulls last, timestamp asc nulls last,
       Raw_Prediction asc nulls last, Final_Score_0_100 asc nulls last) as integer) as position, *
from o
"""

EXPORT_PREDICTIONS_CSV_SQL = f"""
select {_HISTORY_TIME} as timestamp, coalesce(airport_code, 'Unknown') as airport_code,
       Raw_Prediction, Final_Score_0_100
from score_history where ({_HISTORY_TIME}) is not null
"""

_SCENARIO_BASE = """
with s as (
  select scenario_id, airport_code, cast(temp_c as double) as temp_c,
    cast(temp_c as double) - 2 as dew_point_c,
    cast(wind_speed_ms as double) as wind_speed_ms, cast(visibility_m as double) as visibility_m,
    case when coalesce(is_fog, false) then 500.0 else 30000.0 end as ceiling_m,
    cast(precip_depth_mm as double) as precip_depth_mm,
    case when coalesce(is_fog, false) then 1.0 else 0.0 end as is_fog,
    case when precip_depth_mm is null then null
         when precip_depth_mm > 0 and not coalesce(is_snow, false) then 1.0 else 0.0 end as is_rain,
    case when coalesce(is_snow, false) then 1.0 else 0.0 end as is_snow,
    case when coalesce(is_thunder, false) then 1.0 else 0.0 end as is_thunder,
    hour, month, day_of_week
  from scenarios
)
"""

SCENARIO_FEATURES_SQL = _SCENARIO_BASE + "select *, " + ", ".join(
    [f"{c} as {c}_lag{n}" for c in ['wind_speed_ms', 'visibility_m', 'precip_depth_mm', 'is_thunder', 'is_snow'] for n in (1, 3)]
    + [f"{c} as {c}_roll{n}" for c in ['wind_speed_ms', 'precip_depth_mm', 'is_snow', 'is_thunder'] for n in (6, 12)]
) + " from s"


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL."""
    return {**_base_reference_sql(), **index_reference_sql(), **more_reference_sql()}


def _base_reference_sql() -> dict[str, str]:
    return {
        "carrier_flights": CARRIER_FLIGHTS_SQL,
        "flight_departure_times": FLIGHT_DEPARTURE_TIMES_SQL,
        "hourly_flight_outcomes": HOURLY_FLIGHT_OUTCOMES_SQL,
        "monthly_operations_summary": MONTHLY_OPERATIONS_SUMMARY_SQL,
        "standardized_outcomes": STANDARDIZED_OUTCOMES_SQL,
        "carrier_share_by_airport": CARRIER_SHARE_BY_AIRPORT_SQL,
        "airport_code_map": AIRPORT_CODE_MAP_SQL,
        "station_ids": STATION_IDS_SQL,
        "target_stations": TARGET_STATIONS_SQL,
        "station_catalog": STATION_CATALOG_SQL,
        "station_year_files": STATION_YEAR_FILES_SQL,
        "pending_weather_files": PENDING_WEATHER_FILES_SQL,
        "first_available_station": FIRST_AVAILABLE_STATION_SQL,
        "weather_manifest": WEATHER_MANIFEST_SQL,
        "fetch_volume_plan": FETCH_VOLUME_PLAN_SQL,
        "weather_file_audit": WEATHER_FILE_AUDIT_SQL,
        "decoded_weather_reports": DECODED_WEATHER_REPORTS_SQL,
        "hourly_weather_means": HOURLY_WEATHER_MEANS_SQL,
        "hourly_weather": HOURLY_WEATHER_SQL,
        "weather_fill_per_airport": WEATHER_FILL_PER_AIRPORT_SQL,
        "weather_lag_features": WEATHER_LAG_FEATURES_SQL,
        "weather_rolling_means": WEATHER_ROLLING_MEANS_SQL,
        "calendar_features": CALENDAR_FEATURES_SQL,
        "history_severity_bands": HISTORY_SEVERITY_BANDS_SQL,
        "mean_score_by_airport": MEAN_SCORE_BY_AIRPORT_SQL,
        "mean_score_by_hour": MEAN_SCORE_BY_HOUR_SQL,
        "score_airports": SCORE_AIRPORTS_SQL,
        "score_preview": SCORE_PREVIEW_SQL,
        "export_predictions_csv": EXPORT_PREDICTIONS_CSV_SQL,
        "scenario_features": SCENARIO_FEATURES_SQL,
    }


# --- The disruption index and what is built on it -------------------------------------
# The first principal axis is found by power iteration in a recursive CTE over the
# 3x3 covariance of the z-scores; 1000 steps converge whenever the top two
# eigenvalues are apart.

_POWER_STEPS = 1000


def _index_query(body: str, fill_mean: bool = False) -> str:
    z1 = "coalesce(z1, 0)" if fill_mean else "z1"
    return f"""
with recursive h as ({HOURLY_FLIGHT_OUTCOMES_SQL}),
c as (select * from h where avg_arr_delay is not null and percent_cancelled is not null
      and percent_diverted is not null),
s as (select count(*) as n, avg(avg_arr_delay) m1, stddev_pop(avg_arr_delay) s1,
             avg(percent_cancelled) m2, stddev_pop(percent_cancelled) s2,
             avg(percent_diverted) m3, stddev_pop(percent_diverted) s3 from c),
zc as (select case when s1 = 0 then 0 else (avg_arr_delay - m1) / s1 end as z1,
              case when s2 = 0 then 0 else (percent_cancelled - m2) / s2 end as z2,
              case when s3 = 0 then 0 else (percent_diverted - m3) / s3 end as z3
       from c, s),
cov as (select covar_pop(z1, z1) a11, covar_pop(z1, z2) a12, covar_pop(z1, z3) a13,
               covar_pop(z2, z2) a22, covar_pop(z2, z3) a23, covar_pop(z3, z3) a33 from zc),
it(i, v1, v2, v3) as (
  select 0, 1.0::double, 1.0::double, 1.0::double
  union all
  select i + 1,
    (a11 * v1 + a12 * v2 + a13 * v3) / sqrt(pow(a11 * v1 + a12 * v2 + a13 * v3, 2)
      + pow(a12 * v1 + a22 * v2 + a23 * v3, 2) + pow(a13 * v1 + a23 * v2 + a33 * v3, 2)),
    (a12 * v1 + a22 * v2 + a23 * v3) / sqrt(pow(a11 * v1 + a12 * v2 + a13 * v3, 2)
      + pow(a12 * v1 + a22 * v2 + a23 * v3, 2) + pow(a13 * v1 + a23 * v2 + a33 * v3, 2)),
    (a13 * v1 + a23 * v2 + a33 * v3) / sqrt(pow(a11 * v1 + a12 * v2 + a13 * v3, 2)
      + pow(a12 * v1 + a22 * v2 + a23 * v3, 2) + pow(a13 * v1 + a23 * v2 + a33 * v3, 2))
  from it, cov where i < {_POWER_STEPS}
),
w as (select case when v1 < 0 then -1 else 1 end * v1 as w1,
              case when v1 < 0 then -1 else 1 end * v2 as w2,
              case when v1 < 0 then -1 else 1 end * v3 as w3
      from it where i = {_POWER_STEPS}),
zall as (
  select h.*,
    case when s1 = 0 then (case when avg_arr_delay is not null then 0 end)
         else (avg_arr_delay - m1) / s1 end as z1,
    case when s2 = 0 then 0 else (percent_cancelled - m2) / s2 end as z2,
    case when s3 = 0 then 0 else (percent_diverted - m3) / s3 end as z3
  from h, s
),
idx as (
  select airport_code, timestamp, avg_arr_delay, percent_cancelled, percent_diverted,
         {z1} * w1 + z2 * w2 + z3 * w3 as Disruption_Index
  from zall, w
)
{body}
"""


DISRUPTION_INDEX_SQL = _index_query("select * from idx")

DISRUPTION_INDEX_FILL_MEAN_SQL = _index_query("select * from idx", fill_mean=True)

DISRUPTION_LOADINGS_SQL = _index_query(
    """,
ev as (
  select w1, w2, w3, a11 + a22 + a33 as tr,
    a11 * (a22 * a33 - a23 * a23) - a12 * (a12 * a33 - a23 * a13) + a13 * (a12 * a23 - a22 * a13) as det,
    w1 * (a11 * w1 + a12 * w2 + a13 * w3) + w2 * (a12 * w1 + a22 * w2 + a23 * w3)
      + w3 * (a13 * w1 + a23 * w2 + a33 * w3) as l1
  from w, cov
),
ev2 as (
  select *, ((tr - l1) + sqrt(greatest((tr - l1) * (tr - l1) - 4 * det / l1, 0))) / 2 as l2 from ev
)
select m.metric, m.loading, l1 as eigenvalue1, l2 as eigenvalue2, l1 / tr as explained, s.n as n_rows
from ev2, s, (select 'avg_arr_delay' as metric, w1 as loading, 1 as o from w
              union all select 'percent_cancelled', w2, 2 from w
              union all select 'percent_diverted', w3, 3 from w) m
"""
)

AIRPORT_DISRUPTION_RANKING_SQL = _index_query(
    """,
a as (select airport_code, avg(Disruption_Index) as mean_index,
             count(Disruption_Index) as hours from idx group by 1)
select *, cast(row_number() over (order by mean_index desc nulls last, airport_code) as integer) as rank
from a
"""
)

DAILY_DISRUPTION_SUMMARY_SQL = _index_query(
    """,
d as (select *, cast(timestamp as date) as day,
             max(Disruption_Index) over (partition by airport_code, cast(timestamp as date)) as mx
      from idx where Disruption_Index is not null)
select airport_code, day, count(*) as hours, avg(Disruption_Index) as mean_index,
       max(Disruption_Index) as max_index,
       min(timestamp) filter (where Disruption_Index = mx) as worst_hour
from d group by 1, 2
"""
)

WORST_DISRUPTION_HOURS_SQL = _index_query(
    """,
r as (select *, cast(row_number() over (partition by airport_code
             order by Disruption_Index desc, timestamp asc) as integer) as rank
      from idx where Disruption_Index is not null)
select airport_code, rank, timestamp, Disruption_Index, avg_arr_delay, percent_cancelled
from r where rank <= 10
"""
)

_FEATURES = f"""
hw as ({HOURLY_WEATHER_SQL}),
k as (select regexp_replace(airport_code, '^K', '') as code, * exclude (airport_code) from hw),
feat as (
  select code as airport_code, timestamp, """ + ", ".join(
    ["temp_c", "dew_point_c", "wind_speed_ms", "visibility_m", "ceiling_m", "precip_depth_mm",
     "is_fog", "is_rain", "is_snow", "is_thunder"]
) + """,
    hour(timestamp) as hour, month(timestamp) as month, isodow(timestamp) - 1 as day_of_week, """ + ", ".join(
    f"lag({c}, {n}) over (partition by code order by timestamp) as {c}_lag{n}"
    for c in _LAG_COLUMNS
    for n in (1, 3)
) + ", " + ", ".join(
    f"avg({c}) over (partition by code order by timestamp rows between {n - 1} preceding "
    f"and current row) as {c}_roll{n}"
    for c in _ROLL_COLUMNS
    for n in (6, 12)
) + """
  from k
),
j as (select f.*, i.avg_arr_delay, i.percent_cancelled, i.percent_diverted, i.Disruption_Index
      from feat f join idx i on f.airport_code = i.airport_code and f.timestamp = i.timestamp)
"""

_TRAINING_COLUMNS = (
    ["airport_code", "timestamp", "temp_c", "dew_point_c", "wind_speed_ms", "visibility_m",
     "ceiling_m", "precip_depth_mm", "is_fog", "is_rain", "is_snow", "is_thunder",
     "hour", "month", "day_of_week"]
    + [f"{c}_lag{n}" for c in _LAG_COLUMNS for n in (1, 3)]
    + [f"{c}_roll{n}" for c in _ROLL_COLUMNS for n in (6, 12)]
    + ["avg_arr_delay", "percent_cancelled", "percent_diverted", "Disruption_Index"]
)

_TRAINING = _FEATURES + """,
tt as (select """ + ", ".join(_TRAINING_COLUMNS) + """ from j
       where """ + " and ".join(f"{c} is not null" for c in _TRAINING_COLUMNS) + """)
"""

WEATHER_OUTCOME_JOIN_SQL = _index_query(
    "," + _FEATURES + """
select airport_code, timestamp, wind_speed_ms, visibility_m, precip_depth_mm, avg_arr_delay,
       percent_cancelled, percent_diverted, Disruption_Index from j
"""
)

TRAINING_TABLE_SQL = _index_query("," + _TRAINING + "select * from tt")


def _split_sql(order: str) -> str:
    return _index_query(
        "," + _TRAINING + f""",
sp as (select airport_code, timestamp, Disruption_Index,
              row_number() over (order by {order}) as row_number, count(*) over () as n from tt)
"""
    )


ORDERED_SPLIT_SQL = _split_sql("airport_code, timestamp") + """
select airport_code, timestamp, row_number, row_number <= (n * 4) // 5 as is_train from sp
"""

TIME_ORDERED_SPLIT_SQL = _split_sql("timestamp, airport_code") + """
select airport_code, timestamp, row_number, row_number <= (n * 4) // 5 as is_train from sp
"""

MINMAX_SCORES_SQL = _split_sql("airport_code, timestamp") + """,
lab as (select *, row_number <= (n * 4) // 5 as is_train from sp),
r as (select min(Disruption_Index) lo, max(Disruption_Index) hi from lab where is_train)
select airport_code, timestamp, Disruption_Index as value,
       (Disruption_Index - lo) / (case when hi = lo then 1 else hi - lo end) * 100 as score
from lab, r where not is_train
"""

TRAINING_ROW_DROPS_SQL = _index_query(
    "," + _FEATURES + """
select airport_code, count(*) as joined,
  count(*) filter (where """ + " and ".join(f"{c} is not null" for c in _TRAINING_COLUMNS) + """) as kept,
  count(*) - count(*) filter (where """ + " and ".join(f"{c} is not null" for c in _TRAINING_COLUMNS) + """) as dropped,
  count(*) filter (where Disruption_Index is null) as null_label,
  count(*) filter (where """ + " or ".join(f"{c}_lag3 is null" for c in _LAG_COLUMNS) + """) as null_lag
from j group by 1
"""
)

HOURLY_COMPLETENESS_SQL = _index_query(
    "," + _TRAINING + """,
t as (select distinct regexp_replace(icao, '^K', '') as airport_code from airport_targets),
wh as (select code as airport_code, count(*) n from k group by 1),
fh as (select airport_code, count(*) n, count(*) filter (where avg_arr_delay is null) nn
       from idx group by 1),
jh as (select airport_code, count(*) n from j group by 1),
th as (select airport_code, count(*) n from tt group by 1)
select t.airport_code, coalesce(wh.n, 0) as weather_hours, coalesce(fh.n, 0) as flight_hours,
       coalesce(fh.nn, 0) as null_delay_hours, coalesce(jh.n, 0) as joined_hours,
       coalesce(th.n, 0) as training_rows
from t left join wh using (airport_code) left join fh using (airport_code)
       left join jh using (airport_code) left join th using (airport_code)
"""
)

WIND_DISRUPTION_PROFILE_SQL = _index_query(
    "," + _FEATURES + """
select cast(floor(wind_speed_ms / 5) * 5 as double) as band, count(*) as hours,
       avg(Disruption_Index) as mean_index, avg(percent_cancelled) as mean_cancelled
from j where wind_speed_ms is not null group by 1
"""
)

AIRPORT_ONE_HOT_SQL = _index_query(
    "," + _TRAINING + """,
cats as (select distinct airport_code as cat from j)
select tt.airport_code, tt.timestamp, 'airport_' || cat as feature,
       case when tt.airport_code = cat then 1.0 else 0.0 end as value
from tt, cats
"""
)

WEATHER_CONDITION_HOURS_SQL = _index_query(
    """,
""" + _MEANS.strip()[len("with "):] + """,
mk as (select regexp_replace(airport_code, '^K', '') as code, * exclude (airport_code) from means),
mj as (select mk.*, idx.Disruption_Index from mk left join idx
       on mk.code = idx.airport_code and mk.timestamp = idx.timestamp),
u as (
  select code, 'fog' as condition, coalesce(is_fog > 0, false) as present, Disruption_Index from mj
  union all select code, 'rain', coalesce(is_rain > 0, false), Disruption_Index from mj
  union all select code, 'snow', coalesce(is_snow > 0, false), Disruption_Index from mj
  union all select code, 'thunder', coalesce(is_thunder > 0, false), Disruption_Index from mj
)
select code as airport_code, condition, count(*) filter (where present) as hours,
       avg(Disruption_Index) filter (where present) as mean_index
from u group by 1, 2
"""
)


def index_reference_sql() -> dict[str, str]:
    """Reference SQL of the index and the jobs built on it."""
    return {
        "disruption_index": DISRUPTION_INDEX_SQL,
        "disruption_index_fill_mean": DISRUPTION_INDEX_FILL_MEAN_SQL,
        "disruption_loadings": DISRUPTION_LOADINGS_SQL,
        "airport_disruption_ranking": AIRPORT_DISRUPTION_RANKING_SQL,
        "daily_disruption_summary": DAILY_DISRUPTION_SUMMARY_SQL,
        "worst_disruption_hours": WORST_DISRUPTION_HOURS_SQL,
        "weather_outcome_join": WEATHER_OUTCOME_JOIN_SQL,
        "training_table": TRAINING_TABLE_SQL,
        "ordered_split": ORDERED_SPLIT_SQL,
        "time_ordered_split": TIME_ORDERED_SPLIT_SQL,
        "minmax_scores": MINMAX_SCORES_SQL,
        "training_row_drops": TRAINING_ROW_DROPS_SQL,
        "hourly_completeness": HOURLY_COMPLETENESS_SQL,
        "wind_disruption_profile": WIND_DISRUPTION_PROFILE_SQL,
        "airport_one_hot": AIRPORT_ONE_HOT_SQL,
        "weather_condition_hours": WEATHER_CONDITION_HOURS_SQL,
    }


# --- More jobs: audits, clock-hour windows, train-only fit, time-zone alignment --------


def _axis_ctes(p: str, rows: str) -> str:
    """CTEs ``{p}s`` (means, deviations), ``{p}cov`` and ``{p}w`` (oriented axis) fitted
    over the complete rows of CTE ``rows`` (columns avg_arr_delay, percent_cancelled,
    percent_diverted)."""
    return f"""
{p}c as (select * from {rows} where avg_arr_delay is not null and percent_cancelled is not null
         and percent_diverted is not null),
{p}s as (select count(*) as n, avg(avg_arr_delay) m1, stddev_pop(avg_arr_delay) s1,
                avg(percent_cancelled) m2, stddev_pop(percent_cancelled) s2,
                avg(percent_diverted) m3, stddev_pop(percent_diverted) s3 from {p}c),
{p}zc as (select case when s1 = 0 then 0 else (avg_arr_delay - m1) / s1 end as z1,
                 case when s2 = 0 then 0 else (percent_cancelled - m2) / s2 end as z2,
                 case when s3 = 0 then 0 else (percent_diverted - m3) / s3 end as z3
          from {p}c, {p}s),
{p}cov as (select covar_pop(z1, z1) a11, covar_pop(z1, z2) a12, covar_pop(z1, z3) a13,
                  covar_pop(z2, z2) a22, covar_pop(z2, z3) a23, covar_pop(z3, z3) a33 from {p}zc),
{p}it(i, v1, v2, v3) as (
  select 0, 1.0::double, 1.0::double, 1.0::double
  union all
  select i + 1,
    (a11 * v1 + a12 * v2 + a13 * v3) / sqrt(pow(a11 * v1 + a12 * v2 + a13 * v3, 2)
      + pow(a12 * v1 + a22 * v2 + a23 * v3, 2) + pow(a13 * v1 + a23 * v2 + a33 * v3, 2)),
    (a12 * v1 + a22 * v2 + a23 * v3) / sqrt(pow(a11 * v1 + a12 * v2 + a13 * v3, 2)
      + pow(a12 * v1 + a22 * v2 + a23 * v3, 2) + pow(a13 * v1 + a23 * v2 + a33 * v3, 2)),
    (a13 * v1 + a23 * v2 + a33 * v3) / sqrt(pow(a11 * v1 + a12 * v2 + a13 * v3, 2)
      + pow(a12 * v1 + a22 * v2 + a23 * v3, 2) + pow(a13 * v1 + a23 * v2 + a33 * v3, 2))
  from {p}it, {p}cov where i < {_POWER_STEPS}
),
{p}w as (select case when v1 < 0 then -1 else 1 end * v1 as w1,
                case when v1 < 0 then -1 else 1 end * v2 as w2,
                case when v1 < 0 then -1 else 1 end * v3 as w3
         from {p}it where i = {_POWER_STEPS})
"""


def _apply_axis(p: str, rows: str) -> str:
    """Disruption_Index of every row of CTE ``rows`` with the axis of prefix ``p``."""
    return f"""
(select r.*, (case when s1 = 0 then (case when avg_arr_delay is not null then 0 end)
                   else (avg_arr_delay - m1) / s1 end) * w1
           + (case when s2 = 0 then 0 else (percent_cancelled - m2) / s2 end) * w2
           + (case when s3 = 0 then 0 else (percent_diverted - m3) / s3 end) * w3
           as Disruption_Index
 from {rows} r, {p}s, {p}w)
"""


FLIGHT_RECORD_QUARANTINE_SQL = _DEPARTURES + """
select FL_DATE, ORIGIN, CRS_DEP_TIME,
  case when fd is null then 'bad_date' when CRS_DEP_TIME is null then 'null_time'
       else 'bad_time' end as reason
from t where departure is null
"""

_FLIGHT_DATE = """cast(coalesce(
    case when regexp_full_match(FL_DATE, '\\d{4}-\\d{2}-\\d{2}')
         then try_strptime(FL_DATE, '%Y-%m-%d') end,
    case when regexp_full_match(FL_DATE, '\\d{1,2}/\\d{1,2}/\\d{4} \\d{1,2}:\\d{2}:\\d{2} [AaPp][Mm]')
         then try_strptime(split_part(FL_DATE, ' ', 1), '%m/%d/%Y') end) as date)"""

DUPLICATE_FLIGHT_AUDIT_SQL = f"""
with g as (select *, count(*) as n from flights group by all),
p as (
  select file_name, n, {_FLIGHT_DATE} as fd,
    make_date(cast(regexp_extract(file_name, 'T_ONTIME_REPORTING_(\\d{{4}})_(\\d{{1,2}})\\.zip$', 1) as int),
              cast(regexp_extract(file_name, 'T_ONTIME_REPORTING_(\\d{{4}})_(\\d{{1,2}})\\.zip$', 2) as int), 1)
      as am
  from g
)
select file_name, cast(sum(n) as bigint) as rows, cast(sum(n) - count(*) as bigint) as repeated,
  cast(coalesce(sum(n) filter (where date_trunc('month', fd) < am), 0) as bigint) as late,
  cast(coalesce(sum(n) filter (where fd is null), 0) as bigint) as bad_date
from p group by 1
"""

WEATHER_INTERACTION_FEATURES_SQL = f"""
with h as ({HOURLY_WEATHER_SQL})
select regexp_replace(airport_code, '^K', '') as airport_code, timestamp,
       wind_speed_ms * is_snow as wind_x_snow, temp_c * is_rain as temp_x_rain,
       visibility_m * is_fog as vis_x_fog
from h
"""

WEATHER_COVERAGE_GAPS_SQL = f"""
with h as ({HOURLY_WEATHER_SQL}),
p as (select airport_code, timestamp,
             lag(timestamp) over (partition by airport_code order by timestamp) as prev from h)
select airport_code, prev + interval 1 hour as gap_start, timestamp - interval 1 hour as gap_end,
       cast(epoch(timestamp - prev) / 3600 - 1 as bigint) as missing_hours
from p where prev is not null and timestamp - prev > interval 1 hour
"""

WEATHER_TIME_WINDOW_FEATURES_SQL = f"""
with h as ({HOURLY_WEATHER_SQL}),
k as (select regexp_replace(airport_code, '^K', '') as code, timestamp, wind_speed_ms,
             precip_depth_mm from h)
select k.code as airport_code, k.timestamp,
  l1.wind_speed_ms as wind_speed_ms_lag1h, l3.wind_speed_ms as wind_speed_ms_lag3h,
  avg(k.wind_speed_ms) over (partition by k.code order by k.timestamp
      range between interval '5 hours 59 minutes 59 seconds' preceding and current row) as wind_speed_ms_roll6h,
  avg(k.wind_speed_ms) over (partition by k.code order by k.timestamp
      range between interval '11 hours 59 minutes 59 seconds' preceding and current row) as wind_speed_ms_roll12h,
  l1.precip_depth_mm as precip_depth_mm_lag1h, l3.precip_depth_mm as precip_depth_mm_lag3h,
  avg(k.precip_depth_mm) over (partition by k.code order by k.timestamp
      range between interval '5 hours 59 minutes 59 seconds' preceding and current row) as precip_depth_mm_roll6h,
  avg(k.precip_depth_mm) over (partition by k.code order by k.timestamp
      range between interval '11 hours 59 minutes 59 seconds' preceding and current row) as precip_depth_mm_roll12h
from k
left join k l1 on l1.code = k.code and l1.timestamp = k.timestamp - interval 1 hour
left join k l3 on l3.code = k.code and l3.timestamp = k.timestamp - interval 3 hour
"""

DECODED_WEATHER_STRICT_PRECIP_SQL = _DECODED + f""",
sp as (
  select airport_code, date_trunc('hour', try_strptime(DATE, '%Y-%m-%dT%H:%M:%S')) as timestamp,
    {_num('AA1', 1)} as f
  from lines
  where regexp_full_match(DATE, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}')
)
select airport_code, timestamp,
  avg(case when f = 9999 then null when f / 10 <= 1000 then f / 10 else 0 end) as precip_depth_mm,
  count(*) filter (where f = 9999) as precip_marker_lines
from sp where timestamp is not null group by 1, 2
"""

WEATHER_REPORT_AIRPORTS_SQL = _DECODED + """
select file_name, airport_code, DATE, TMP, DEW, WND, VIS, CIG, AA1, AW1 from lines
"""


def _sentinel_select(field: str, sub: int, marker: str | None) -> str:
    x = _num(field, sub)
    if field in ("TMP", "DEW"):
        x = f"abs({x})"
    sentinel = f"count(*) filter (where {x} = {marker})" if marker else "0"
    return f"""
select file_name, '{field}' as field, count(*) as lines,
       count(*) filter (where {field} is null) as null_cells,
       cast({sentinel} as bigint) as sentinel,
       count(*) filter (where {field} is not null and {_num(field, sub)} is null) as unparsed
from lines group by 1"""


WEATHER_SENTINEL_AUDIT_SQL = _DECODED + "\n union all ".join(
    _sentinel_select(f, sub, m)
    for f, sub, m in (
        ("TMP", 0, "9999"), ("DEW", 0, "9999"), ("WND", 3, "9999"), ("VIS", 0, "999999"),
        ("CIG", 0, "99999"), ("AA1", 1, "9999"), ("AW1", 0, None),
    )
)

DUPLICATE_REPORT_AUDIT_SQL = _FILE_STATUS + """,
rl as (
  select r.*, split_part(r.file_name, '_', 1) as airport_code,
         date_trunc('hour', try_strptime(r.DATE, '%Y-%m-%dT%H:%M:%S')) as ts
  from weather_reports r join st on r.file_name = st.file_name
  where st.status = 'accepted'
    and regexp_full_match(r.DATE, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}')
)
select airport_code, ts as timestamp, count(*) as lines,
  count(distinct (file_name, STATION, DATE, SOURCE, REPORT_TYPE, CALL_SIGN, QUALITY_CONTROL,
                  TMP, WND, VIS, DEW, CIG, AA1, AW1, REM)) as distinct_lines,
  list_sort(list_distinct(list(REPORT_TYPE))) as report_types
from rl where ts is not null group by 1, 2 having count(*) >= 2
"""

AIRPORT_STATION_COVERAGE_SQL = _FIRST_AVAILABLE + """,
""" + _FILE_STATUS.strip()[len("with "):].replace("\nst as (", "\nfst as (") + """,
t as (select distinct icao from airport_targets),
ns as (select icao, count(distinct station_id) n from cat group by 1),
ay as (select icao, count(distinct year) n from ranked where rn = 1 group by 1),
fp as (select split_part(file_name, '_', 1) as icao, count(*) n,
              count(*) filter (where status = 'accepted') na
       from fst where contains(file_name, '_') group by 1)
select t.icao, coalesce(ns.n, 0) as stations, coalesce(ay.n, 0) as available_years,
       coalesce(fp.n, 0) as files_present, coalesce(fp.na, 0) as accepted_files
from t left join ns using (icao) left join ay using (icao) left join fp using (icao)
"""

DISRUPTION_INDEX_TRAIN_FIT_SQL = _index_query(
    "," + _TRAINING + """,
sp as (select airport_code, timestamp, row_number() over (order by airport_code, timestamp) as rn,
              count(*) over () as n from tt),
tk as (select airport_code, timestamp from sp where rn <= (n * 4) // 5),
marked as (select h.*, (tk.airport_code is not null and h.avg_arr_delay is not null
                        and h.percent_cancelled is not null and h.percent_diverted is not null) as is_fit
           from h left join tk on h.airport_code = tk.airport_code and h.timestamp = tk.timestamp),
fitrows as (select * from marked where is_fit),
""" + _axis_ctes("f", "fitrows").strip() + """
select airport_code, timestamp, is_fit, Disruption_Index from """ + _apply_axis("f", "marked") + " x"
)

TIMEZONE_ALIGNED_JOIN_SQL = "with recursive " + _DEPARTURES.strip()[len("with "):] + """,
z as (select t.*, a.time_zone,
             timezone('UTC', timezone(a.time_zone, t.departure)) as d
      from t join airport_targets a on t.ORIGIN = regexp_replace(a.icao, '^K', '')
      where t.departure is not null),
u as (select *, case when timezone(time_zone, timezone('UTC', d - interval 1 hour)) = departure
                     then d - interval 1 hour else d end as utc from z),
h as (select ORIGIN as airport_code, date_trunc('hour', utc) as timestamp,
             avg(ARR_DELAY) as avg_arr_delay, avg(CANCELLED) as percent_cancelled,
             avg(DIVERTED) as percent_diverted from u group by 1, 2),
""" + _axis_ctes("p", "h").strip() + """,
idx as """ + _apply_axis("p", "h") + """,
""" + _MEANS.strip()[len("with "):] + """,
hw as (select airport_code, timestamp, """ + ", ".join(
    f"last_value({m} ignore nulls) over (order by airport_code, timestamp "
    f"rows between unbounded preceding and current row) as {m}"
    for m in _MEASURES
) + """ from means),
k as (select regexp_replace(airport_code, '^K', '') as code, timestamp, wind_speed_ms,
             precip_depth_mm from hw)
select k.code as airport_code, k.timestamp, k.wind_speed_ms, k.precip_depth_mm,
       idx.avg_arr_delay, idx.Disruption_Index
from k join idx on k.code = idx.airport_code and k.timestamp = idx.timestamp
"""


WEATHER_HOUR_COVERAGE_BY_MONTH_SQL = _MEANS + """
select airport_code, cast(date_trunc('month', timestamp) as date) as month,
       count(*) as observed_hours,
       count(*) / (day(last_day(cast(date_trunc('month', timestamp) as date))) * 24) as share
from means group by 1, 2
"""


_LEG_DEPARTURES = _DEPARTURES.replace(CARRIER_FLIGHTS_SQL, """
select * from flights where OP_UNIQUE_CARRIER = 'WN' and CANCELLED = 0 and TAIL_NUM is not null
""")

DEPARTURE_WEATHER_SQL = _DECODED + "," + _DEPARTURES.strip()[len("with "):] + """,
zones as (select regexp_replace(icao, '^K', '') as ORIGIN, arg_min(time_zone, icao) as time_zone from airport_targets group by 1),
z as (select t.*, zones.time_zone, timezone('UTC', timezone(zones.time_zone, t.departure)) as later
      from t join zones using (ORIGIN) where t.departure is not null),
u as (select *, case when timezone(time_zone, timezone('UTC', later - interval 1 hour)) = departure
                     then later - interval 1 hour else later end as departure_utc from z),
reports as (
  select regexp_replace(airport_code, '^K', '') as code, try_strptime(DATE, '%Y-%m-%dT%H:%M:%S') as report_time, """ + ", ".join(
    f"avg({m}) as {m}" for m in _MEASURES
) + """
  from decoded
  where regexp_full_match(DATE, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}') and try_strptime(DATE, '%Y-%m-%dT%H:%M:%S') is not null
  group by 1, 2
)
select u.ORIGIN, u.departure, u.departure_utc, r.report_time, epoch(u.departure_utc - r.report_time) / 60 as report_age_minutes,
       """ + ", ".join(f"r.{m}" for m in _MEASURES) + """, u.ARR_DELAY, u.CANCELLED, u.DIVERTED
from u asof left join reports r on u.ORIGIN = r.code and u.departure_utc >= r.report_time
"""

KNOCK_ON_DELAYS_SQL = "with recursive " + _LEG_DEPARTURES.strip()[len("with "):] + """,
legs as (
  select TAIL_NUM, departure, OP_CARRIER_FL_NUM, ORIGIN, DEST, max(ARR_DELAY) as delay,
         row_number() over (partition by TAIL_NUM, cast(departure as date)
                            order by departure, OP_CARRIER_FL_NUM, ORIGIN, DEST) as place
  from t where departure is not null group by 1, 2, 3, 4, 5
),
late as (select *, cast(departure as date) as day from legs where delay >= 15),
inherits as (
  select l.*, b.place is not null as inherited
  from late l left join late b
    on b.TAIL_NUM = l.TAIL_NUM and b.day = l.day and b.place = l.place - 1 and b.DEST = l.ORIGIN
),
chain as (
  select *, ORIGIN as source from inherits where not inherited
  union all
  select i.*, c.source from inherits i join chain c
    on i.inherited and i.TAIL_NUM = c.TAIL_NUM and i.day = c.day and i.place = c.place + 1
)
select source as source_airport, ORIGIN as airport_code, count(*) as late_legs,
       count(*) filter (inherited) as inherited_legs, sum(delay) as delay_minutes
from chain group by 1, 2
"""


BACKUP_WEATHER_STATIONS_SQL = _FIRST_AVAILABLE + f""",
ids as (select USAF || {_PADDED_WBAN} as id, ICAO, radians(LAT) as lat, radians(LON) as lon from station_history),
own as (select distinct ICAO as icao, id from ids where ICAO in (select icao from airport_targets)),
places as (select distinct id, lat, lon from ids where lat is not null and lon is not null),
years as (select unnest([2022, 2023, 2024]) as year),
near as (
  select a.icao, y.year, c.id, round(min(2 * 6371 * asin(sqrt(least(1,
           pow(sin((c.lat - p.lat) / 2), 2) + cos(c.lat) * cos(p.lat) * pow(sin((c.lon - p.lon) / 2), 2))))), 3) as km
  from own a join places p on p.id = a.id cross join years y
  join places c on (a.icao, c.id) not in (select (icao, id) from own)
  join archive_listing l on l.path = y.year || '/' || c.id || '.csv'
  group by 1, 2, 3
),
best as (select icao, year, min((km, id)) as b from near group by 1, 2)
select t.icao, y.year, exists (select 1 from ranked f where f.icao = t.icao and f.year = y.year) as own_available,
       b[2] as station_id, y.year || '/' || b[2] || '.csv' as source_path, b[1] as distance_km
from airport_targets t cross join years y left join best on best.icao = t.icao and best.year = y.year
"""

STORM_SPELLS_SQL = _DECODED + """,
stormy as (
  select *, try_strptime(DATE, '%Y-%m-%dT%H:%M:%S') as reported from decoded
  where regexp_full_match(DATE, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}')
    and (is_thunder = 1 or is_snow = 1 or wind_speed_ms > 15)
),
gaps as (select *, coalesce(reported - lag(reported) over w >= interval 6 hour, true) as begins
         from stormy where reported is not null window w as (partition by airport_code order by reported)),
numbered as (select *, sum(begins::int) over (partition by airport_code order by reported rows unbounded preceding) as spell from gaps)
select airport_code, min(reported) as started, max(reported) as ended, count(*) as reports, max(wind_speed_ms) as max_wind_ms,
       min(visibility_m) as min_visibility_m, bool_or(is_thunder = 1) as had_thunder, bool_or(is_snow = 1) as had_snow
from numbered group by airport_code, spell
"""

_NUMERIC_FEATURES = _TRAINING_COLUMNS[2:-4]

FEATURE_NAMES_SQL = _index_query(
    "," + _FEATURES + """,
cats as (select distinct airport_code from j),
num as (select unnest([""" + ", ".join(f"'{c}'" for c in _NUMERIC_FEATURES) + """]) as feature,
               unnest(range(1, """ + str(len(_NUMERIC_FEATURES) + 1) + """)) as position)
select cast(position as integer) as position, feature, 'numeric' as kind from num
union all
select cast(""" + str(len(_NUMERIC_FEATURES)) + """ + row_number() over (order by airport_code) as integer),
       'airport_' || airport_code, 'airport' from cats
"""
)


FILL_CARRY_AUDIT_SQL = _MEANS + """,
g as (select airport_code, timestamp, """ + ", ".join(
    f"last_value({m} ignore nulls) over (order by airport_code, timestamp "
    f"rows between unbounded preceding and current row) as {m}"
    for m in _MEASURES
) + """ from means),
p as (select airport_code, timestamp, """ + ", ".join(
    f"last_value({m} ignore nulls) over (partition by airport_code order by timestamp "
    f"rows between unbounded preceding and current row) as {m}"
    for m in _MEASURES
) + """ from means),
c as (select g.airport_code, """ + ", ".join(
    f"count(*) filter (where p.{m} is null and g.{m} is not null) as {m}" for m in _MEASURES
) + """
      from g join p on g.airport_code = p.airport_code and g.timestamp = p.timestamp
      group by 1)
""" + " union all ".join(
    f"select airport_code, '{m}' as measure, {m} as carried_hours from c" for m in _MEASURES
) + """
"""


STATION_CONTINUITY_AUDIT_SQL = _FIRST_AVAILABLE + """,
fa as (select icao, year, station_id from ranked where rn = 1)
select icao, year, station_id,
       lag(station_id) over (partition by icao order by year) as previous_station_id,
       coalesce(station_id <> lag(station_id) over (partition by icao order by year), false) as changed
from fa
"""


FLIGHT_ARCHIVE_LANDING_SQL = f"""
with f as (select file_name, OP_UNIQUE_CARRIER = 'WN' and ORIGIN in ({TARGET_IATA}) as kept from flights)
select file_name, count(*) as rows_read, count(*) filter (where kept) as rows_landed
from f group by 1
"""


_COMPARED = ("temp_c", "wind_speed_ms", "visibility_m", "precip_depth_mm", "is_fog", "is_rain", "is_snow", "is_thunder")

SIMILAR_PAST_HOURS_SQL = _index_query(
    "," + _TRAINING + f""", what_if as ({SCENARIO_FEATURES_SQL}),
spread as (select {", ".join(f"stddev_pop({m}) as {m}, min({m}) < max({m}) as {m}_varies" for m in _COMPARED)} from tt),
pairs as (
    select s.scenario_id, h.airport_code, h.timestamp, h.avg_arr_delay, h.percent_cancelled, h."Disruption_Index",
           round(sqrt({" + ".join(f"case when s.{m} is null or not d.{m}_varies then 0 else pow((s.{m} - h.{m}) / d.{m}, 2) end" for m in _COMPARED)}), 6) as distance
    from what_if s join tt h on s.airport_code = h.airport_code, spread d
), ranked as (select *, row_number() over (partition by scenario_id order by distance, timestamp) as rank from pairs)
select scenario_id, rank, airport_code, timestamp, distance, avg_arr_delay, percent_cancelled, "Disruption_Index"
from ranked where rank <= 10"""
)


def more_reference_sql() -> dict[str, str]:
    return {
        "flight_archive_landing": FLIGHT_ARCHIVE_LANDING_SQL,
        "station_continuity_audit": STATION_CONTINUITY_AUDIT_SQL,
        "fill_carry_audit": FILL_CARRY_AUDIT_SQL,
        "feature_names": FEATURE_NAMES_SQL,
        "weather_hour_coverage_by_month": WEATHER_HOUR_COVERAGE_BY_MONTH_SQL,
        "flight_record_quarantine": FLIGHT_RECORD_QUARANTINE_SQL,
        "duplicate_flight_audit": DUPLICATE_FLIGHT_AUDIT_SQL,
        "weather_interaction_features": WEATHER_INTERACTION_FEATURES_SQL,
        "weather_coverage_gaps": WEATHER_COVERAGE_GAPS_SQL,
        "weather_time_window_features": WEATHER_TIME_WINDOW_FEATURES_SQL,
        "decoded_weather_strict_precip": DECODED_WEATHER_STRICT_PRECIP_SQL,
        "weather_report_airports": WEATHER_REPORT_AIRPORTS_SQL,
        "weather_sentinel_audit": WEATHER_SENTINEL_AUDIT_SQL,
        "duplicate_report_audit": DUPLICATE_REPORT_AUDIT_SQL,
        "airport_station_coverage": AIRPORT_STATION_COVERAGE_SQL,
        "disruption_index_train_fit": DISRUPTION_INDEX_TRAIN_FIT_SQL,
        "timezone_aligned_join": TIMEZONE_ALIGNED_JOIN_SQL,
        "backup_weather_stations": BACKUP_WEATHER_STATIONS_SQL,
        "storm_spells": STORM_SPELLS_SQL,
        "departure_weather": DEPARTURE_WEATHER_SQL,
        "knock_on_delays": KNOCK_ON_DELAYS_SQL,
        "similar_past_hours": SIMILAR_PAST_HOURS_SQL,
    }
