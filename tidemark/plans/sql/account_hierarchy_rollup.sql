WITH RECURSIVE accounts AS (
  SELECT account_id, parent_account_id FROM current_accounts WHERE account_id IS NOT NULL
), walk(account_id, node, depth, path) AS (
  SELECT account_id, account_id, 0, [account_id] FROM accounts
  UNION ALL
  SELECT w.account_id, p.account_id, w.depth + 1, list_append(w.path, p.account_id)
  FROM walk w
  JOIN accounts n ON n.account_id = w.node
  JOIN accounts p ON p.account_id = n.parent_account_id
  WHERE NOT list_contains(w.path, p.account_id)
), tops AS (
  SELECT w.account_id, w.node AS top_account_id, w.depth
  FROM walk w JOIN accounts n ON n.account_id = w.node
  WHERE n.parent_account_id IS NULL
     OR NOT EXISTS (SELECT 1 FROM accounts q WHERE q.account_id = n.parent_account_id)
), resolved AS (
  SELECT a.account_id, t.top_account_id, CAST(t.depth AS INTEGER) AS depth
  FROM accounts a LEFT JOIN tops t ON t.account_id = a.account_id
), group_amounts AS (
  SELECT r.top_account_id, sum(f.amount) AS amount
  FROM resolved r JOIN fct_opportunities f ON f.account_id = r.account_id
  WHERE r.top_account_id IS NOT NULL AND f.is_closed = false
  GROUP BY r.top_account_id
)
SELECT r.account_id, r.top_account_id, r.depth,
       CASE WHEN r.top_account_id IS NULL THEN NULL
            ELSE CAST(round(coalesce(g.amount, 0), 2) AS DECIMAL(38, 2)) END AS group_open_amount
FROM resolved r LEFT JOIN group_amounts g ON g.top_account_id = r.top_account_id
