-- Fill-order pairs whose account, symbol or side differ (NULL equals NULL).
SELECT DISTINCT f.trade_id, f.order_id, f.account_id AS fill_account_id, o.account_id AS order_account_id,
       f.symbol AS fill_symbol, o.symbol AS order_symbol, f.side AS fill_side, o.side AS order_side
FROM fills f JOIN parent_orders o ON f.order_id = o.order_id
WHERE f.account_id IS DISTINCT FROM o.account_id OR f.symbol IS DISTINCT FROM o.symbol OR f.side IS DISTINCT FROM o.side
