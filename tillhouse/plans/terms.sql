-- Named subqueries that the statements beside the queries share.
WITH
fields(place, field_name, header, kind, max_length) AS (
    VALUES
        (1, 'invoice_id', 'Invoice ID', 'text', 20),
        (2, 'branch', 'Branch', 'text', 10),
        (3, 'city', 'City', 'text', 50),
        (4, 'customer_type', 'Customer type', 'text', 10),
        (5, 'gender', 'Gender', 'text', 10),
        (6, 'product_line', 'Product line', 'text', 50),
        (7, 'unit_price', 'Unit price', 'number', NULL),
        (8, 'quantity', 'Quantity', 'number', NULL),
        (9, 'tax_5_percent', 'Tax 5%', 'number', NULL),
        (10, 'total', 'Total', 'number', NULL),
        (11, 'sale_date', 'Date', 'date', NULL),
        (12, 'sale_time', 'Time', 'time', NULL),
        (13, 'payment', 'Payment', 'text', 20),
        (14, 'cost_of_goods_sold', 'cogs', 'number', NULL),
        (15, 'gross_margin_percentage', 'gross margin percentage', 'number', NULL),
        (16, 'gross_income', 'gross income', 'number', NULL),
        (17, 'rating', 'Rating', 'number', NULL)
),

-- Feed files: good deliveries, those that are loadable in the end, and their records.
good_deliveries AS (
    SELECT *, file_name LIKE '%.csv' AND file_name NOT LIKE '%/%' AS loadable
    FROM feed_files WHERE http_status < 400
),
waiting_files AS (
    SELECT * FROM good_deliveries WHERE loadable
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY file_name)
),
file_lines AS (
    SELECT delivery_id, file_name, fetched_at,
        row_number() OVER (PARTITION BY delivery_id ORDER BY place) - 1 AS line_no,
        [
            if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS cells
    FROM (
        SELECT delivery_id, file_name, fetched_at,
            unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM (
            SELECT *, regexp_split_to_array(regexp_replace(body, '^(\x{FEFF}|ï»¿)', ''), '\r?\n') AS lines
            FROM good_deliveries
        )
    )
    WHERE trim(line, ' ') <> ''
),
records AS (
    SELECT r.delivery_id, r.file_name, r.line_no, r.fetched_at,
        [nullif(r.cells[place], '') FOR place IN h.places] AS texts,
        ['short', 'ok', 'long'][sign(len(r.cells) - len(h.cells)) + 2] AS shape,
        [r.cells[i] FOR i IN range(1, len(h.cells) + 1) IF NOT list_contains(h.places, i)] AS extras
    FROM file_lines r
    JOIN (
        SELECT delivery_id, cells, list(list_position(cells, header) ORDER BY place) AS places
        FROM file_lines, fields WHERE line_no = 0 GROUP BY ALL
    ) h USING (delivery_id)
    WHERE r.line_no > 0
),

-- Feed rows (without a delivery) and records, judged field by field.
raw_rows AS (
    SELECT NULL::BIGINT AS delivery_id, file_name, line_no, landed_at,
        [
            invoice_id, branch, city, customer_type, gender, product_line, unit_price, quantity,
            tax_5_percent, total, sale_date, sale_time, payment, cost_of_goods_sold,
            gross_margin_percentage, gross_income, rating
        ] AS texts,
        'ok' AS shape, []::VARCHAR[] AS extras
    FROM feed_rows
    UNION ALL
    SELECT * FROM records
),
cells AS (
    SELECT *,
        trim(raw_value, ' ') AS bare,
        coalesce(raw_value, '') IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ) AS missing,
        kind = 'number' AND regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number,
        CASE
            WHEN kind = 'text' AND length(rtrim(raw_value, ' ')) <= max_length THEN raw_value
            WHEN is_number THEN CASE field_name
                WHEN 'quantity' THEN try(bare::DECIMAL(10, 0)::INTEGER)::VARCHAR
                WHEN 'gross_margin_percentage' THEN try(bare::DECIMAL(5, 2))::VARCHAR
                WHEN 'rating' THEN try(bare::DECIMAL(3, 1))::VARCHAR
                ELSE try(bare::DECIMAL(10, 2))::VARCHAR END
            WHEN kind = 'date' AND bare LIKE '%0000%' THEN NULL
            WHEN kind = 'date' AND regexp_full_match(bare, '\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d')
                THEN try_strptime(bare, ['%m/%d/%Y', '%Y-%m-%d'])::DATE::VARCHAR
            WHEN kind = 'time' AND regexp_full_match(bare, '\d\d?:\d\d(:\d\d)?|(0?[1-9]|1\d):\d\d [AaPp][Mm]')
                THEN try_strptime(upper(bare), ['%H:%M', '%H:%M:%S', '%I:%M %p'])::TIME::VARCHAR
        END AS stored,
        CASE
            WHEN missing THEN 'missing'
            WHEN stored IS NOT NULL OR kind IS NULL THEN NULL
            WHEN kind = 'text' THEN 'too_long'
            WHEN is_number THEN 'overflow'
            ELSE 'unreadable'
        END AS reason
    FROM (
        SELECT * EXCLUDE (texts, extras),
            unnest(texts || extras) AS raw_value, generate_subscripts(texts || extras, 1) AS place
        FROM raw_rows
    ) LEFT JOIN fields USING (place)
),
feed_cells AS (SELECT * FROM cells WHERE delivery_id IS NULL),
judged AS (
    SELECT delivery_id, file_name, line_no, landed_at,
        CASE
            WHEN bool_or(missing) OR shape = 'short' THEN 'incomplete'
            WHEN count(reason) > 0 OR shape = 'long' THEN 'faulty'
            ELSE 'valid'
        END AS verdict,
        list(stored ORDER BY place)[:17] AS version,
        list(if(is_number, (try(bare::DOUBLE) + 0)::VARCHAR, raw_value) ORDER BY place)[:17] AS as_sent
    FROM cells GROUP BY delivery_id, file_name, line_no, landed_at, shape
),
typed_rows AS (
    SELECT * EXCLUDE (as_sent),
        verdict <> 'incomplete'
            AND line_no > min(line_no) OVER (PARTITION BY delivery_id, file_name, as_sent) AS is_copy,
        {
            invoice_id: version[1], branch: version[2], city: version[3],
            customer_type: version[4], gender: version[5], product_line: version[6],
            unit_price: version[7]::DECIMAL(10, 2), quantity: version[8]::INTEGER,
            tax_5_percent: version[9]::DECIMAL(10, 2), total: version[10]::DECIMAL(10, 2),
            sale_date: version[11]::DATE, sale_time: version[12], payment: version[13],
            cost_of_goods_sold: version[14]::DECIMAL(10, 2),
            gross_margin_percentage: version[15]::DECIMAL(5, 2),
            gross_income: version[16]::DECIMAL(10, 2), rating: version[17]::DECIMAL(3, 1)
        } AS sale
    FROM judged
),
feed AS (SELECT * FROM typed_rows WHERE delivery_id IS NULL),
valid_feed AS (SELECT *, sale.* FROM feed WHERE verdict = 'valid'),
first_in_feed AS (
    SELECT * FROM valid_feed
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY file_name, line_no) = 1
),
new_in_feed AS (SELECT * FROM first_in_feed ANTI JOIN nds_sales USING (invoice_id)),
waiting_records AS (SELECT *, sale.* FROM typed_rows SEMI JOIN waiting_files USING (delivery_id)),
new_in_files AS (
    SELECT * FROM waiting_records ANTI JOIN nds_sales USING (invoice_id) WHERE verdict = 'valid'
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY file_name, line_no) = 1
),

-- The variables of the analysis: unrounded measures and the codes of the categories.
variables AS (
    SELECT file_name, line_no, field_name, kind, raw_value,
        if(is_number, try(bare::DOUBLE), dense_rank() OVER per_field - 1) AS value
    FROM feed_cells SEMI JOIN valid_feed USING (file_name, line_no)
    WHERE kind IN ('text', 'number') AND field_name <> 'invoice_id'
    WINDOW per_field AS (PARTITION BY field_name ORDER BY raw_value)
),

-- Stored sales and facts with the names behind their keys.
named_sales AS (
    SELECT s.*, branch_name, city_name, customer_type, gender, product_line_name, payment_type,
        branch_name || city_name || gender || product_line_name || payment_type IS NOT NULL AS found,
        {
            invoice_id: invoice_id, branch: branch_name, city: city_name,
            customer_type: customer_type, gender: gender, product_line: product_line_name,
            unit_price: unit_price, quantity: quantity, tax_5_percent: tax_5_percent, total: total,
            sale_date: sale_date, sale_time: sale_time, payment: payment_type,
            cost_of_goods_sold: cost_of_goods_sold, gross_margin_percentage: gross_margin_percentage,
            gross_income: gross_income, rating: rating
        } AS sale
    FROM nds_sales s
    LEFT JOIN nds_branch USING (branch_id)
    LEFT JOIN nds_city USING (city_id)
    LEFT JOIN nds_customer USING (customer_id)
    LEFT JOIN nds_product_line USING (product_line_id)
    LEFT JOIN nds_payment USING (payment_id)
),
pending AS (SELECT * FROM named_sales WHERE found AND NOT is_transferred),
new_facts AS (SELECT * FROM pending ANTI JOIN fact_sales USING (invoice_id)),
named_facts AS (
    SELECT invoice_id, b.member_value AS branch, c.member_value AS city,
        u.member_value AS customer_type, u.gender, l.member_value AS product_line,
        unit_price, quantity, tax_5_percent, total,
        d.member_value::DATE AS sale_date, t.member_value AS sale_time, p.member_value AS payment,
        cost_of_goods_sold, gross_margin_percentage, gross_income, rating
    FROM fact_sales
    LEFT JOIN dim_members b ON b.dim_name = 'branch' AND b.member_id = branch_id
    LEFT JOIN dim_members c ON c.dim_name = 'city' AND c.member_id = city_id
    LEFT JOIN dim_members u ON u.dim_name = 'customer' AND u.member_id = customer_id
    LEFT JOIN dim_members l ON l.dim_name = 'product_line' AND l.member_id = product_line_id
    LEFT JOIN dim_members p ON p.dim_name = 'payment' AND p.member_id = payment_id
    LEFT JOIN dim_members d ON d.dim_name = 'date' AND d.member_id = date_id
    LEFT JOIN dim_members t ON t.dim_name = 'time' AND t.member_id = time_id
),

-- The latest event of each run.
latest_events AS (
    SELECT *,
        count(*) OVER (PARTITION BY load_id) AS event_count,
        min(status_time) OVER (PARTITION BY load_id) AS first_time,
        CASE status WHEN 'completed' THEN 'success' WHEN 'failed' THEN 'failed'
            ELSE 'in_progress' END AS outcome
    FROM load_status WHERE load_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY status_time DESC, load_status_id DESC) = 1
)
