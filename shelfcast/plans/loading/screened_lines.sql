-- Every line of the three feed folders with its outcome, and its required columns as a map.
WITH layout (feed, name, kind, is_key) AS (VALUES
    ('sales', 'date', 'date', true),
    ('sales', 'sku_id', 'text', true),
    ('sales', 'units_sold', 'double', false),
    ('sales', 'revenue', 'double', false),
    ('sales', 'unit_price', 'double', false),
    ('sales', 'promo_flag', 'int', false),
    ('stock', 'date', 'date', true),
    ('stock', 'sku_id', 'text', true),
    ('stock', 'on_hand_units', 'bigint', false),
    ('stock', 'on_order_units', 'bigint', false),
    ('stock', 'lead_time_days', 'int', false),
    ('stock', 'reorder_point', 'bigint', false),
    ('products', 'sku_id', 'text', true),
    ('products', 'category', 'text', false),
    ('products', 'subcategory', 'text', false),
    ('products', 'launch_date', 'date', false),
    ('products', 'unit_cost', 'double', false),
    ('products', 'list_price', 'double', false)
), tokenized AS (
    SELECT *,
           split_part(file_name, '/', 1) AS feed,
           line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
           regexp_replace(line_text, if(is_header, '^\x{FEFF}|\r$', '\r$'), '', 'g') AS body,
           regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS tokens
    FROM extract_lines
    WHERE regexp_matches(file_name, '^(sales|stock|products)/')
), lines AS (
    SELECT *,
           CASE WHEN array_to_string(tokens, ',') = body THEN
               [if(t LIKE '"%', replace(t[2:-2], '""', '"'), t) FOR t IN tokens]
           END AS fields
    FROM tokenized
), cells AS (
    SELECT l.line_id, name, kind, is_key,
           len(h.fields) AS n_names,
           list_position(h.fields, name) AS place,
           CASE WHEN l.fields[place] NOT IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL')
                THEN l.fields[place] END AS cell
    FROM lines l
    JOIN lines h ON h.file_name = l.file_name AND h.is_header
    JOIN layout ON layout.feed = l.feed
), checks AS (
    SELECT line_id, n_names,
           map(list(name), list(cell)) AS cells,
           count(place) = count(*) AS header_ok,
           bool_or(is_key AND cell IS NULL) AS lacks_key,
           bool_or(cell IS NOT NULL AND CASE kind
               WHEN 'text' THEN true
               WHEN 'date' THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d')
                   AND try_cast(cell AS DATE) >= DATE '0001-01-01'
               WHEN 'double' THEN regexp_full_match(cell, '-?\d+(\.\d+)?')
                   AND isfinite(try_cast(cell AS DOUBLE))
               WHEN 'int' THEN regexp_full_match(cell, '-?\d+(\.0+)?')
                   AND try_cast(cell AS INT) IS NOT NULL
               WHEN 'bigint' THEN regexp_full_match(cell, '-?\d+(\.0+)?')
                   AND try_cast(cell AS BIGINT) IS NOT NULL
           END IS NOT TRUE) AS is_unreadable
    FROM cells
    GROUP BY line_id, n_names
)
SELECT line_id, file_name, line_text, feed, header_ok, cells,
       CASE WHEN is_header THEN 'header'
            WHEN body = '' THEN 'empty'
            WHEN NOT header_ok THEN 'bad_header'
            WHEN fields IS NULL THEN 'broken_quoting'
            WHEN len(fields) <> n_names THEN 'field_count'
            WHEN is_unreadable THEN 'bad_value'
            WHEN lacks_key THEN 'null_key'
            ELSE 'accepted'
       END AS outcome
FROM lines
JOIN checks USING (line_id)
