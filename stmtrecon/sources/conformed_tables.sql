WITH c_lines AS (
    SELECT DISTINCT ON (id)
        id,
        nullif(rtrim(record_locator, ' '), '') AS record_locator,
        supplier_id,
        amount,
        nullif(rtrim(currency, ' '), '') AS currency,
        nullif(rtrim(statement_locator, ' '), '') AS statement_locator,
        nullif(rtrim(status, ' '), '') AS status,
        created,
        modified
    FROM hotel_statement
),
c_orders AS (
    SELECT
        id,
        nullif(rtrim(record_locator, ' '), '') AS record_locator,
        supplier_id,
        total_amount,
        nullif(rtrim(total_amount_currency, ' '), '') AS total_amount_currency,
        total_cost,
        nullif(rtrim(total_cost_currency, ' '), '') AS total_cost_currency,
        nullif(rtrim(status, ' '), '') AS status,
        checkin,
        checkout,
        created,
        modified
    FROM payment_order
),
c_suppliers AS (
    SELECT
        id,
        nullif(rtrim(legal_name, ' '), '') AS legal_name,
        nullif(rtrim(tax_payer_id, ' '), '') AS tax_payer_id,
        nullif(rtrim(country, ' '), '') AS country,
        nullif(rtrim(conciliation_criteria, ' '), '') AS conciliation_criteria,
        conciliation_tolerance_perc,
        conciliation_tolerance_max,
        nullif(rtrim(status, ' '), '') AS status
    FROM hotel_supplier
),
c_ledger AS (
    SELECT
        id,
        hotel_statement_id,
        nullif(rtrim(statement_locator, ' '), '') AS statement_locator,
        payment_order_id,
        conciliated_amount,
        nullif(rtrim(conciliated_amount_currency, ' '), '') AS conciliated_amount_currency,
        adjustment_amount,
        nullif(rtrim(adjustment_amount_currency, ' '), '') AS adjustment_amount_currency,
        nullif(rtrim(status, ' '), '') AS status,
        created,
        modified,
        status_id
    FROM conciliation
),
c_status AS (
    SELECT id, nullif(rtrim(name, ' '), '') AS name FROM conciliation_status
)
