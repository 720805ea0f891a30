"""loglens: web-server log analytics on Spark.

Three inputs are handled:

* a document-download log (CSV files with a fixed 15-column layout, or the same
  files read as raw text lines),
* an access log in Apache combined format plus one trailing quoted field, read
  from a message topic or from files holding the topic's records.

From them the library builds batch reports (hits, bytes sent, average bytes and
distinct visitors per status class, address, document, second and missing page),
a status-volume report over loosely parsed text lines, sliding-window traffic
monitors and error alerts. Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions; the monitors and alerts accept batch
and streaming DataFrames alike.
"""

__version__ = "0.1.0"
