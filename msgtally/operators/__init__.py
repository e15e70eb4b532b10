"""DataFrame-to-DataFrame operators over the landed tables: counts, deliveries,
latency, delete audits, envelopes, notifications, files, sessions, sketches."""
