SELECT cid, kind, count(*) AS mentions FROM {counted_mentions} GROUP BY ALL
