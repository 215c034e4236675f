"""DataFrame operators: routing and typing of topic records, record
deduplication, request-log shaping, sessionization and table maintenance."""
