"""DuckDB SQL stating the results of the text-line ingest and status-volume queries.

Reads a view ``download_lines`` (line_id, file_name, value).
"""

_VOLUME_CLASS = """CASE substr(code, 1, 1) WHEN '2' THEN '2xx Success' WHEN '3' THEN '3xx Redirection'
    WHEN '4' THEN '4xx Client errors' WHEN '5' THEN '5xx Server errors' END"""


def _ingest(collapse: bool) -> str:
    fields = "string_split(value, ',')"
    if collapse:
        fields = f"list_filter({fields}, lambda x: x <> '')"
    return f"""
split_lines AS (SELECT {fields} AS f FROM download_lines),
records AS (
    SELECT f[1] AS ip, f[2] AS date, f[3] AS time, f[4] AS zone, f[5] AS cik, f[6] AS accession,
           f[8] AS code, TRY_CAST(f[9] AS DOUBLE) AS size
    FROM split_lines
    WHERE len(f) >= 9 AND NOT starts_with(f[1], 'ip') AND TRY_CAST(f[9] AS DOUBLE) IS NOT NULL
)"""


def _volume(collapse: bool, visitor: str) -> str:
    return "WITH " + _ingest(collapse) + f"""
SELECT label, count(*)::BIGINT AS hits, count(DISTINCT ({visitor}))::BIGINT AS visitors,
       round_even(sum(size) / 1048576, 2) AS tx_mib,
       round_even(sum(size) / 1048576 / count(*), 2) AS avg_tx_mib
FROM (SELECT *, {_VOLUME_CLASS} AS label FROM records)
WHERE label IS NOT NULL
GROUP BY label
"""


INGESTED_LINES = "WITH " + _ingest(False) + "\nSELECT * FROM records\n"

INGESTED_LINES_COLLAPSED = "WITH " + _ingest(True) + "\nSELECT * FROM records\n"

STATUS_VOLUME = _volume(False, "ip, date, time, zone, cik")

STATUS_VOLUME_SEVEN_FIELD = _volume(False, "ip, date, time, zone, cik, code, size")

STATUS_VOLUME_COLLAPSED = _volume(True, "ip, date, time, zone, cik")


def _number(x: str) -> str:
    return f"CASE WHEN isnan({x}) THEN chr(65533) ELSE rtrim(rtrim(printf('%.2f', {x}), '0'), '.') END"


STATUS_VOLUME_LINES = "WITH v AS (" + STATUS_VOLUME + f""")
SELECT label || chr(9) || 'hits=' || hits || ',visitors=' || visitors
       || ',txAmount=' || {_number('tx_mib')} || ',txAverageAmount=' || {_number('avg_tx_mib')} AS value
FROM v
"""
