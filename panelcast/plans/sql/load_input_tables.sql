WITH headers(source, header) AS (
    VALUES ('train', 'id,date,store_nbr,family,sales,onpromotion'),
           ('test', 'id,date,store_nbr,family,onpromotion'),
           ('oil', 'date,dcoilwtico'),
           ('holidays', 'date,description'),
           ('transactions', 'date,store_nbr,transactions')
),
split AS (
    SELECT line_id, source, line, string_split(header, ',') AS names,
           regexp_extract_all(',' || line, ',' || '("([^"]|"")*"|[^",]*)', 1) AS raw,
           list_transform(raw, lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM csv_lines JOIN headers USING (source)
    WHERE line NOT IN ('', header)
),
texts AS (
    SELECT line_id, source, array_to_string(raw, ',') = line AND len(raw) = len(names) AS shapely,
           nullif(fields[list_position(names, 'id')], '') AS id,
           nullif(fields[list_position(names, 'date')], '') AS date,
           nullif(fields[list_position(names, 'store_nbr')], '') AS store_nbr,
           nullif(fields[list_position(names, 'family')], '') AS family,
           nullif(fields[list_position(names, 'sales')], '') AS sales,
           nullif(fields[list_position(names, 'onpromotion')], '') AS onpromotion,
           nullif(fields[list_position(names, 'dcoilwtico')], '') AS dcoilwtico,
           nullif(fields[list_position(names, 'transactions')], '') AS transactions
    FROM split
),
checked AS (
    SELECT *, CASE
        WHEN NOT shapely THEN 'bad_shape'
        WHEN coalesce(strftime(try_cast(date AS DATE), '%Y-%m-%d') <> date, true)
             OR NOT regexp_full_match(date, '[0-9]{4}-[0-9-]+') OR date < '0001' THEN 'bad_date'
        WHEN list_bool_or(list_transform(
                 [id, store_nbr, onpromotion, transactions],
                 lambda t: NOT regexp_full_match(t, '[+-]?[0-9]+')
                     OR (t IS NOT NULL AND try_cast(t AS BIGINT) IS NULL)))
             OR (onpromotion IS NOT NULL AND try_cast(onpromotion AS INT) IS NULL)
             OR list_bool_or(list_transform(
                 [sales, dcoilwtico],
                 lambda t: NOT regexp_full_match(t, 'NaN|[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
                     OR (t IS NOT NULL AND coalesce(isinf(try_cast(t AS DOUBLE)), true))))
             THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM texts
)
SELECT line_id, source, status,
       if(status = 'ok', id::BIGINT, NULL) AS id,
       if(status = 'ok', date::DATE, NULL) AS date,
       if(status = 'ok', store_nbr::BIGINT, NULL) AS store_nbr,
       if(status = 'ok', family, NULL) AS family,
       if(status = 'ok', nullif(sales, 'NaN')::DOUBLE, NULL) AS sales,
       if(status = 'ok', onpromotion::INT, NULL) AS onpromotion,
       if(status = 'ok', nullif(dcoilwtico, 'NaN')::DOUBLE, NULL) AS dcoilwtico,
       if(status = 'ok', transactions::BIGINT, NULL) AS transactions
FROM checked
