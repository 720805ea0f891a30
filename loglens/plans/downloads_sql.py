"""DuckDB SQL stating the results of the download-log queries, over a view ``download_log``.

Used as an independent check of the Spark plans: each constant computes the
same rows directly, one plain aggregation per report.
"""


def _avg(total: str, count: str) -> str:
    # Half away from zero to two decimals, in exact integer arithmetic.
    return f"(CASE WHEN {count} > 0 THEN sign({total}) * ((abs({total}) * 200 + {count}) // (2 * {count})) / 100.0 END)"


# The cleaning rules: a valid 'yyyy-MM-dd HH:mm:ss' time, and no null, NaN or
# empty text in any field a report may read.
_WITH_TS = """
raw_ts AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM download_log
),
flagged AS (
    SELECT *,
        coalesce(ts IS NOT NULL
            AND coalesce(ip, '') <> '' AND coalesce(cik, '') <> ''
            AND coalesce(accession, '') <> '' AND coalesce(extension, '') <> ''
            AND code IS NOT NULL AND NOT isnan(code) AND size IS NOT NULL AND NOT isnan(size)
            AND idx IS NOT NULL AND NOT isnan(idx) AND noRefer IS NOT NULL AND NOT isnan(noRefer)
            AND noAgent IS NOT NULL AND NOT isnan(noAgent) AND find IS NOT NULL AND NOT isnan(find)
            AND crawler IS NOT NULL AND NOT isnan(crawler), false) AS complete
    FROM raw_ts
)"""

_CLEAN = _WITH_TS + """,
clean AS (
    SELECT ip, ts,
        TRY_CAST(trunc(TRY_CAST(cik AS DOUBLE)) AS INTEGER) AS cik,
        accession, extension,
        TRY_CAST(trunc(code) AS INTEGER) AS status,
        TRY_CAST(trunc(size) AS BIGINT) AS bytes,
        TRY_CAST(trunc(idx) AS INTEGER) AS idx,
        TRY_CAST(trunc(noRefer) AS INTEGER) AS no_refer,
        TRY_CAST(trunc(noAgent) AS INTEGER) AS no_agent,
        TRY_CAST(trunc(find) AS INTEGER) AS find,
        TRY_CAST(trunc(crawler) AS INTEGER) AS crawler
    FROM flagged WHERE complete
)"""

_REPORT_CLASS = """CASE WHEN status BETWEEN 200 AND 299 THEN '2xx Success'
    WHEN status BETWEEN 300 AND 399 THEN '3xx Redirection'
    WHEN status BETWEEN 400 AND 499 THEN '4xx Client Errors'
    ELSE '5xx Server Errors' END"""

_GENERAL_CLASS = f"CASE WHEN status = 404 THEN '404 Not Found' ELSE {_REPORT_CLASS} END"

_DOC_LABEL = "CAST(cik AS VARCHAR) || '/' || accession || '/' || extension"

_MEASURES = f"""count(*)::BIGINT AS hits, sum(bytes)::BIGINT AS tx_amount,
        count(DISTINCT (ip, ts, crawler))::BIGINT AS visitors"""


def _with_summary(report_cte: str) -> str:
    return "WITH " + _CLEAN + ",\nreport AS (" + report_cte + f""")
SELECT label, hits, tx_amount, {_avg('tx_amount', 'hits')} AS avg_tx, visitors FROM report
UNION ALL SELECT 'Min', min(hits), min(tx_amount), 0.0, min(visitors) FROM report
UNION ALL SELECT 'Max', max(hits), max(tx_amount), 0.0, max(visitors) FROM report
UNION ALL SELECT 'Sum', sum(hits)::BIGINT, sum(tx_amount)::BIGINT, 0.0, sum(visitors)::BIGINT FROM report
"""


LOG_WITH_EVENT_TIME = "WITH " + _WITH_TS + """
SELECT ip, ts, cik, accession, extension, code, size, idx, noRefer, noAgent, find, crawler FROM flagged
"""

COMPLETE_LOG_ROWS = "WITH " + _WITH_TS + """
SELECT ip, ts, cik, accession, extension, code, size, idx, noRefer, noAgent, find, crawler FROM flagged WHERE complete
"""

REJECTED_LOG_ROWS = "WITH " + _WITH_TS + """
SELECT ip, date, time, zone, cik, accession, extension, code, size, idx, noRefer, noAgent, find, crawler, browser
FROM flagged WHERE NOT complete
"""

CLEAN_LOG = "WITH " + _CLEAN + "\nSELECT * FROM clean\n"

STATUS_CLASSES = "WITH " + _CLEAN + f"""
SELECT DISTINCT status,
    {_REPORT_CLASS} AS report_class,
    {_GENERAL_CLASS} AS general_class,
    CASE WHEN status BETWEEN 200 AND 299 THEN '2xx Success'
         WHEN status BETWEEN 300 AND 399 THEN '3xx Redirection'
         WHEN status BETWEEN 400 AND 499 THEN '4xx Client error'
         ELSE '5xx Server error' END AS monitor_class,
    CASE substr(CAST(status AS VARCHAR), 1, 1) WHEN '2' THEN '2xx Success' WHEN '3' THEN '3xx Redirection'
         WHEN '4' THEN '4xx Client errors' WHEN '5' THEN '5xx Server errors' END AS volume_class
FROM clean
"""

STATUS_REPORT_WITH_SUMMARY = _with_summary(
    f"SELECT {_REPORT_CLASS} AS label, {_MEASURES} FROM clean GROUP BY 1"
)

IP_REPORT_WITH_SUMMARY = _with_summary(f"SELECT ip AS label, {_MEASURES} FROM clean GROUP BY ip")

DOCUMENT_REPORT_WITH_SUMMARY = _with_summary(
    f"SELECT {_DOC_LABEL} AS label, {_MEASURES} FROM clean GROUP BY cik, accession, extension"
)

DATETIME_REPORT_WITH_SUMMARY = _with_summary(
    f"SELECT strftime(ts, '%Y-%m-%d %H:%M:%S') AS label, {_MEASURES} FROM clean GROUP BY ts"
)

NOT_FOUND_REPORT_WITH_SUMMARY = _with_summary(
    f"SELECT {_DOC_LABEL} AS label, {_MEASURES} FROM clean WHERE status = 404 GROUP BY cik, accession, extension"
)

STATUS_BREAKDOWN = "WITH " + _CLEAN + f"""
SELECT {_GENERAL_CLASS} AS label, {_MEASURES}, sum(no_refer)::BIGINT AS no_refer
FROM clean GROUP BY 1
"""

SITE_TOTALS = "WITH " + _CLEAN + f""",
b AS (SELECT {_GENERAL_CLASS} AS label, {_MEASURES}, sum(no_refer) AS no_refer FROM clean GROUP BY 1)
SELECT coalesce(sum(hits), 0)::BIGINT AS hits,
       coalesce(sum(tx_amount), 0)::BIGINT AS tx_amount,
       coalesce(sum(visitors), 0)::BIGINT AS visitors,
       (coalesce(sum(hits), 0) - coalesce(sum(no_refer), 0))::BIGINT AS with_referer,
       coalesce(sum(hits) FILTER (WHERE label = '404 Not Found'), 0)::BIGINT AS not_found,
       coalesce(sum(hits) FILTER (WHERE label IN ('2xx Success', '3xx Redirection')), 0)::BIGINT AS successful,
       (coalesce(sum(hits), 0)
        - coalesce(sum(hits) FILTER (WHERE label IN ('2xx Success', '3xx Redirection')), 0))::BIGINT AS failed
FROM b
"""

FILER_REPORT = "WITH " + _CLEAN + f""",
r AS (SELECT cik, {_MEASURES} FROM clean GROUP BY cik)
SELECT cik, hits, tx_amount, {_avg('tx_amount', 'hits')} AS avg_tx, visitors FROM r
"""

HOURLY_TRAFFIC = "WITH " + _CLEAN + f""",
r AS (SELECT date_trunc('hour', ts) AS hour_start, {_MEASURES} FROM clean GROUP BY 1)
SELECT hour_start, hits, tx_amount, {_avg('tx_amount', 'hits')} AS avg_tx, visitors FROM r
"""


def _top(report_cte: str, label: str) -> str:
    return "WITH " + _CLEAN + ",\nr AS (" + report_cte + f""")
SELECT row_number() OVER (ORDER BY hits DESC, {label} ASC)::INTEGER AS rank, {label}, hits, tx_amount,
       {_avg('tx_amount', 'hits')} AS avg_tx, visitors
FROM r QUALIFY rank <= 15
"""


TOP_DOCUMENTS = _top(
    f"SELECT {_DOC_LABEL} AS label, {_MEASURES} FROM clean WHERE cik IS NOT NULL GROUP BY cik, accession, extension",
    "label",
)

TOP_NOT_FOUND_DOCUMENTS = _top(
    f"SELECT {_DOC_LABEL} AS label, {_MEASURES} FROM clean WHERE cik IS NOT NULL AND status = 404 "
    "GROUP BY cik, accession, extension",
    "label",
)

TOP_ADDRESSES = _top(f"SELECT ip, {_MEASURES} FROM clean GROUP BY ip", "ip")


def _rows(report_cte: str) -> str:
    return "WITH " + _CLEAN + ",\nreport AS (" + report_cte + f""")
SELECT label, hits, tx_amount, {_avg('tx_amount', 'hits')} AS avg_tx, visitors FROM report
"""


STATUS_REPORT = _rows(f"SELECT {_REPORT_CLASS} AS label, {_MEASURES} FROM clean GROUP BY 1")
IP_REPORT = _rows(f"SELECT ip AS label, {_MEASURES} FROM clean GROUP BY ip")
DOCUMENT_REPORT = _rows(f"SELECT {_DOC_LABEL} AS label, {_MEASURES} FROM clean GROUP BY cik, accession, extension")
DATETIME_REPORT = _rows(f"SELECT strftime(ts, '%Y-%m-%d %H:%M:%S') AS label, {_MEASURES} FROM clean GROUP BY ts")
NOT_FOUND_REPORT = _rows(
    f"SELECT {_DOC_LABEL} AS label, {_MEASURES} FROM clean WHERE status = 404 GROUP BY cik, accession, extension"
)
COMPACT_STATUS_REPORT = "WITH " + _CLEAN + f"""
SELECT {_REPORT_CLASS} AS label, count(*)::BIGINT AS hits, count(DISTINCT (ip, ts, crawler))::BIGINT AS visitors
FROM clean GROUP BY 1
"""
NOT_FOUND_ROWS = "WITH " + _CLEAN + "\nSELECT * FROM clean WHERE status = 404\n"

_READERS = "WITH " + _CLEAN + """,
busy AS (SELECT *, CAST(ts AS DATE) AS day, count(*) OVER (PARTITION BY ip, CAST(ts AS DATE)) AS n FROM clean),
readers AS (SELECT * FROM busy WHERE n <= 50 AND status BETWEEN 200 AND 299 AND idx = 0 AND crawler = 0)"""

FILING_READERSHIP = _READERS + """
SELECT day, cik, accession, count(*)::BIGINT AS downloads, count(DISTINCT ip)::BIGINT AS readers
FROM readers GROUP BY day, cik, accession
"""

FILER_PEERS = _READERS + """,
days AS (SELECT DISTINCT ip, day, cik FROM readers WHERE cik IS NOT NULL),
alone AS (SELECT cik, count(*)::BIGINT AS n FROM days GROUP BY cik),
pairs AS (
    SELECT a.cik AS cik_a, b.cik AS cik_b, count(*)::BIGINT AS shared
    FROM days a JOIN days b ON a.ip = b.ip AND a.day = b.day AND a.cik < b.cik GROUP BY a.cik, b.cik
)
SELECT cik_a, cik_b, shared, x.n AS readers_a, y.n AS readers_b, shared / (x.n + y.n - shared) AS similarity
FROM pairs JOIN alone x ON x.cik = cik_a JOIN alone y ON y.cik = cik_b
"""
