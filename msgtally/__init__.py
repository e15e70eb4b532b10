"""msgtally: message-stream ingest and counting on Spark.

Reads queue messages, JSON envelopes, landed text files and object-store
notifications; tokenises and counts bodies per window or over a whole
table; lands and acknowledges messages in a crash-safe order; and audits
deliveries, deletes and publishes. Every transformation is a DataFrame
function that works on batch tables and on Structured Streaming
DataFrames alike.
"""

__version__ = "0.1.0"
