SELECT * FROM {session_jumps} WHERE from_page BETWEEN 1 AND 6 AND to_page = from_page::HUGEINT + 1
