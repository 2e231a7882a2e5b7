SELECT * FROM (VALUES ('tf', CAST(0 AS BIGINT)), ('df', CAST(0 AS BIGINT)), ('tfidf', CAST(0 AS BIGINT)), ('clouds', CAST(0 AS BIGINT))) t(table_name, row_count)
