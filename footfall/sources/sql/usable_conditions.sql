-- The submitted conditions that can be used, with unset fields as null.
WITH quoted AS (
    SELECT condition_id,
        try_cast(regexp_replace(params, '([{,]\s*)(\w+)\s*:', '\1"\2":', 'g') AS JSON) AS doc
    FROM task_conditions
), fields AS (
    SELECT condition_id,
        nullif(doc ->> 'startDate', '') AS start_date,
        nullif(doc ->> 'endDate', '') AS end_date,
        nullif(doc ->> 'startAge', '') AS start_age,
        nullif(doc ->> 'endAge', '') AS end_age,
        string_split(nullif(doc ->> 'targetPageFlow', ''), ',') AS page_flow,
        string_split(nullif(doc ->> 'professionals', ''), ',') AS professionals,
        string_split(nullif(doc ->> 'gender', ''), ',') AS genders,
        string_split(nullif(doc ->> 'city', ''), ',') AS cities,
        string_split(nullif(doc ->> 'keywords', ''), ',') AS keywords,
        string_split(nullif(doc ->> 'categoryIds', ''), ',') AS categories
    FROM quoted
    WHERE json_type(doc) = 'OBJECT'
)
SELECT * FROM fields WHERE regexp_full_match(concat(start_age, end_age), '[0-9]*')
