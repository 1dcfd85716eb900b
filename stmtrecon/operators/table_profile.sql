SELECT 'hotel_statement' AS table_name, s.c.column_name AS column_name, rows, rows - s.c.filled AS nulls,
    s.c.distinct_values AS distinct_values, s.c.min_value AS min_value, s.c.max_value AS max_value
FROM (SELECT count(*) AS rows, unnest([
    {'column_name': 'id', 'filled': count(id), 'distinct_values': count(DISTINCT id), 'min_value': CAST(min(id) AS VARCHAR), 'max_value': CAST(max(id) AS VARCHAR)},
    {'column_name': 'record_locator', 'filled': count(record_locator), 'distinct_values': count(DISTINCT record_locator), 'min_value': CAST(min(record_locator) AS VARCHAR), 'max_value': CAST(max(record_locator) AS VARCHAR)},
    {'column_name': 'supplier_id', 'filled': count(supplier_id), 'distinct_values': count(DISTINCT supplier_id), 'min_value': CAST(min(supplier_id) AS VARCHAR), 'max_value': CAST(max(supplier_id) AS VARCHAR)},
    {'column_name': 'amount', 'filled': count(amount), 'distinct_values': count(DISTINCT amount), 'min_value': CAST(min(amount) AS VARCHAR), 'max_value': CAST(max(amount) AS VARCHAR)},
    {'column_name': 'currency', 'filled': count(currency), 'distinct_values': count(DISTINCT currency), 'min_value': CAST(min(currency) AS VARCHAR), 'max_value': CAST(max(currency) AS VARCHAR)},
    {'column_name': 'statement_locator', 'filled': count(statement_locator), 'distinct_values': count(DISTINCT statement_locator), 'min_value': CAST(min(statement_locator) AS VARCHAR), 'max_value': CAST(max(statement_locator) AS VARCHAR)},
    {'column_name': 'status', 'filled': count(status), 'distinct_values': count(DISTINCT status), 'min_value': CAST(min(status) AS VARCHAR), 'max_value': CAST(max(status) AS VARCHAR)},
    {'column_name': 'created', 'filled': count(created), 'distinct_values': count(DISTINCT created), 'min_value': CAST(min(created) AS VARCHAR), 'max_value': CAST(max(created) AS VARCHAR)},
    {'column_name': 'modified', 'filled': count(modified), 'distinct_values': count(DISTINCT modified), 'min_value': CAST(min(modified) AS VARCHAR), 'max_value': CAST(max(modified) AS VARCHAR)}
]) AS c FROM hotel_statement) AS s
UNION ALL
SELECT 'payment_order' AS table_name, s.c.column_name AS column_name, rows, rows - s.c.filled AS nulls,
    s.c.distinct_values AS distinct_values, s.c.min_value AS min_value, s.c.max_value AS max_value
FROM (SELECT count(*) AS rows, unnest([
    {'column_name': 'id', 'filled': count(id), 'distinct_values': count(DISTINCT id), 'min_value': CAST(min(id) AS VARCHAR), 'max_value': CAST(max(id) AS VARCHAR)},
    {'column_name': 'record_locator', 'filled': count(record_locator), 'distinct_values': count(DISTINCT record_locator), 'min_value': CAST(min(record_locator) AS VARCHAR), 'max_value': CAST(max(record_locator) AS VARCHAR)},
    {'column_name': 'supplier_id', 'filled': count(supplier_id), 'distinct_values': count(DISTINCT supplier_id), 'min_value': CAST(min(supplier_id) AS VARCHAR), 'max_value': CAST(max(supplier_id) AS VARCHAR)},
    {'column_name': 'total_amount', 'filled': count(total_amount), 'distinct_values': count(DISTINCT total_amount), 'min_value': CAST(min(total_amount) AS VARCHAR), 'max_value': CAST(max(total_amount) AS VARCHAR)},
    {'column_name': 'total_amount_currency', 'filled': count(total_amount_currency), 'distinct_values': count(DISTINCT total_amount_currency), 'min_value': CAST(min(total_amount_currency) AS VARCHAR), 'max_value': CAST(max(total_amount_currency) AS VARCHAR)},
    {'column_name': 'total_cost', 'filled': count(total_cost), 'distinct_values': count(DISTINCT total_cost), 'min_value': CAST(min(total_cost) AS VARCHAR), 'max_value': CAST(max(total_cost) AS VARCHAR)},
    {'column_name': 'total_cost_currency', 'filled': count(total_cost_currency), 'distinct_values': count(DISTINCT total_cost_currency), 'min_value': CAST(min(total_cost_currency) AS VARCHAR), 'max_value': CAST(max(total_cost_currency) AS VARCHAR)},
    {'column_name': 'status', 'filled': count(status), 'distinct_values': count(DISTINCT status), 'min_value': CAST(min(status) AS VARCHAR), 'max_value': CAST(max(status) AS VARCHAR)},
    {'column_name': 'checkin', 'filled': count(checkin), 'distinct_values': count(DISTINCT checkin), 'min_value': CAST(min(checkin) AS VARCHAR), 'max_value': CAST(max(checkin) AS VARCHAR)},
    {'column_name': 'checkout', 'filled': count(checkout), 'distinct_values': count(DISTINCT checkout), 'min_value': CAST(min(checkout) AS VARCHAR), 'max_value': CAST(max(checkout) AS VARCHAR)},
    {'column_name': 'created', 'filled': count(created), 'distinct_values': count(DISTINCT created), 'min_value': CAST(min(created) AS VARCHAR), 'max_value': CAST(max(created) AS VARCHAR)},
    {'column_name': 'modified', 'filled': count(modified), 'distinct_values': count(DISTINCT modified), 'min_value': CAST(min(modified) AS VARCHAR), 'max_value': CAST(max(modified) AS VARCHAR)}
]) AS c FROM payment_order) AS s
UNION ALL
SELECT 'hotel_supplier' AS table_name, s.c.column_name AS column_name, rows, rows - s.c.filled AS nulls,
    s.c.distinct_values AS distinct_values, s.c.min_value AS min_value, s.c.max_value AS max_value
FROM (SELECT count(*) AS rows, unnest([
    {'column_name': 'id', 'filled': count(id), 'distinct_values': count(DISTINCT id), 'min_value': CAST(min(id) AS VARCHAR), 'max_value': CAST(max(id) AS VARCHAR)},
    {'column_name': 'legal_name', 'filled': count(legal_name), 'distinct_values': count(DISTINCT legal_name), 'min_value': CAST(min(legal_name) AS VARCHAR), 'max_value': CAST(max(legal_name) AS VARCHAR)},
    {'column_name': 'tax_payer_id', 'filled': count(tax_payer_id), 'distinct_values': count(DISTINCT tax_payer_id), 'min_value': CAST(min(tax_payer_id) AS VARCHAR), 'max_value': CAST(max(tax_payer_id) AS VARCHAR)},
    {'column_name': 'country', 'filled': count(country), 'distinct_values': count(DISTINCT country), 'min_value': CAST(min(country) AS VARCHAR), 'max_value': CAST(max(country) AS VARCHAR)},
    {'column_name': 'conciliation_criteria', 'filled': count(conciliation_criteria), 'distinct_values': count(DISTINCT conciliation_criteria), 'min_value': CAST(min(conciliation_criteria) AS VARCHAR), 'max_value': CAST(max(conciliation_criteria) AS VARCHAR)},
    {'column_name': 'conciliation_tolerance_perc', 'filled': count(conciliation_tolerance_perc), 'distinct_values': count(DISTINCT conciliation_tolerance_perc), 'min_value': CAST(min(conciliation_tolerance_perc) AS VARCHAR), 'max_value': CAST(max(conciliation_tolerance_perc) AS VARCHAR)},
    {'column_name': 'conciliation_tolerance_max', 'filled': count(conciliation_tolerance_max), 'distinct_values': count(DISTINCT conciliation_tolerance_max), 'min_value': CAST(min(conciliation_tolerance_max) AS VARCHAR), 'max_value': CAST(max(conciliation_tolerance_max) AS VARCHAR)},
    {'column_name': 'status', 'filled': count(status), 'distinct_values': count(DISTINCT status), 'min_value': CAST(min(status) AS VARCHAR), 'max_value': CAST(max(status) AS VARCHAR)}
]) AS c FROM hotel_supplier) AS s
UNION ALL
SELECT 'conciliation' AS table_name, s.c.column_name AS column_name, rows, rows - s.c.filled AS nulls,
    s.c.distinct_values AS distinct_values, s.c.min_value AS min_value, s.c.max_value AS max_value
FROM (SELECT count(*) AS rows, unnest([
    {'column_name': 'id', 'filled': count(id), 'distinct_values': count(DISTINCT id), 'min_value': CAST(min(id) AS VARCHAR), 'max_value': CAST(max(id) AS VARCHAR)},
    {'column_name': 'hotel_statement_id', 'filled': count(hotel_statement_id), 'distinct_values': count(DISTINCT hotel_statement_id), 'min_value': CAST(min(hotel_statement_id) AS VARCHAR), 'max_value': CAST(max(hotel_statement_id) AS VARCHAR)},
    {'column_name': 'statement_locator', 'filled': count(statement_locator), 'distinct_values': count(DISTINCT statement_locator), 'min_value': CAST(min(statement_locator) AS VARCHAR), 'max_value': CAST(max(statement_locator) AS VARCHAR)},
    {'column_name': 'payment_order_id', 'filled': count(payment_order_id), 'distinct_values': count(DISTINCT payment_order_id), 'min_value': CAST(min(payment_order_id) AS VARCHAR), 'max_value': CAST(max(payment_order_id) AS VARCHAR)},
    {'column_name': 'conciliated_amount', 'filled': count(conciliated_amount), 'distinct_values': count(DISTINCT conciliated_amount), 'min_value': CAST(min(conciliated_amount) AS VARCHAR), 'max_value': CAST(max(conciliated_amount) AS VARCHAR)},
    {'column_name': 'conciliated_amount_currency', 'filled': count(conciliated_amount_currency), 'distinct_values': count(DISTINCT conciliated_amount_currency), 'min_value': CAST(min(conciliated_amount_currency) AS VARCHAR), 'max_value': CAST(max(conciliated_amount_currency) AS VARCHAR)},
    {'column_name': 'adjustment_amount', 'filled': count(adjustment_amount), 'distinct_values': count(DISTINCT adjustment_amount), 'min_value': CAST(min(adjustment_amount) AS VARCHAR), 'max_value': CAST(max(adjustment_amount) AS VARCHAR)},
    {'column_name': 'adjustment_amount_currency', 'filled': count(adjustment_amount_currency), 'distinct_values': count(DISTINCT adjustment_amount_currency), 'min_value': CAST(min(adjustment_amount_currency) AS VARCHAR), 'max_value': CAST(max(adjustment_amount_currency) AS VARCHAR)},
    {'column_name': 'status', 'filled': count(status), 'distinct_values': count(DISTINCT status), 'min_value': CAST(min(status) AS VARCHAR), 'max_value': CAST(max(status) AS VARCHAR)},
    {'column_name': 'created', 'filled': count(created), 'distinct_values': count(DISTINCT created), 'min_value': CAST(min(created) AS VARCHAR), 'max_value': CAST(max(created) AS VARCHAR)},
    {'column_name': 'modified', 'filled': count(modified), 'distinct_values': count(DISTINCT modified), 'min_value': CAST(min(modified) AS VARCHAR), 'max_value': CAST(max(modified) AS VARCHAR)},
    {'column_name': 'status_id', 'filled': count(status_id), 'distinct_values': count(DISTINCT status_id), 'min_value': CAST(min(status_id) AS VARCHAR), 'max_value': CAST(max(status_id) AS VARCHAR)}
]) AS c FROM conciliation) AS s
UNION ALL
SELECT 'conciliation_status' AS table_name, s.c.column_name AS column_name, rows, rows - s.c.filled AS nulls,
    s.c.distinct_values AS distinct_values, s.c.min_value AS min_value, s.c.max_value AS max_value
FROM (SELECT count(*) AS rows, unnest([
    {'column_name': 'id', 'filled': count(id), 'distinct_values': count(DISTINCT id), 'min_value': CAST(min(id) AS VARCHAR), 'max_value': CAST(max(id) AS VARCHAR)},
    {'column_name': 'name', 'filled': count(name), 'distinct_values': count(DISTINCT name), 'min_value': CAST(min(name) AS VARCHAR), 'max_value': CAST(max(name) AS VARCHAR)}
]) AS c FROM conciliation_status) AS s
