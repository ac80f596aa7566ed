SELECT from_page, to_page, sum(jumps)::BIGINT AS jumps FROM {session_jumps} GROUP BY ALL
