WITH {state},
h AS (
  SELECT DISTINCT ON (block, log_index) block, log_index, lower(trim(vault)) AS vault,
         lower(trim(strategy)) AS strategy
  FROM harvest_reports
),
v AS (SELECT lower(trim(vault)) AS vault, api_version, decimals FROM vaults
      WHERE product = 'v2' AND api_version IS NOT NULL),
j AS (
  SELECT h.block, h.log_index, h.vault, h.strategy, v.decimals, epoch(b.ts) AS t,
         list_transform(string_split(regexp_replace(v.api_version, '[^0-9.]', '', 'g'), '.'),
                        lambda x: TRY_CAST(x AS INTEGER)) AS ver
  FROM h JOIN v USING (vault) LEFT JOIN blocks b ON b.block = h.block
),
r AS (
  SELECT j.*,
    (SELECT value FROM st WHERE contract = j.vault AND field = 'managementFee' AND arg = '' AND st.block <= j.block - 1
       ORDER BY st.block DESC LIMIT 1) AS bps,
    (SELECT value FROM st WHERE contract = j.vault AND field = 'totalAssets' AND arg = '' AND st.block <= j.block - 1
       ORDER BY st.block DESC LIMIT 1) AS v_assets,
    (SELECT value FROM st WHERE contract = j.vault AND field = 'totalDebt' AND arg = '' AND st.block <= j.block - 1
       ORDER BY st.block DESC LIMIT 1) AS v_debt,
    (SELECT value FROM st WHERE contract = j.vault AND field = 'delegatedAssets' AND arg = ''
       AND st.block <= j.block - 1 ORDER BY st.block DESC LIMIT 1) AS v_delegated,
    (SELECT value FROM st WHERE contract = j.vault AND field = 'lastReport' AND arg = '' AND st.block <= j.block - 1
       ORDER BY st.block DESC LIMIT 1) AS v_last,
    (SELECT value FROM st WHERE contract = j.strategy AND field = 'totalDebt' AND arg = ''
       AND st.block <= j.block - 1 ORDER BY st.block DESC LIMIT 1) AS s_debt,
    (SELECT value FROM st WHERE contract = j.strategy AND field = 'delegatedAssets' AND arg = ''
       AND st.block <= j.block - 1 ORDER BY st.block DESC LIMIT 1) AS s_delegated,
    (SELECT value FROM st WHERE contract = j.strategy AND field = 'lastReport' AND arg = ''
       AND st.block <= j.block - 1 ORDER BY st.block DESC LIMIT 1) AS s_last
  FROM j
),
k AS (
  SELECT *,
    CASE WHEN ver >= [0, 2, 2] AND ver <= [0, 3, 0] THEN 'early'
         WHEN ver >= [0, 3, 1] AND ver <= [0, 3, 3] THEN 'mid'
         WHEN ver >= [0, 3, 4] AND ver <= [0, 3, 4] THEN 'v034'
         WHEN ver >= [0, 3, 5] THEN 'late' END AS basis
  FROM r
)
SELECT block, log_index, vault, strategy,
  (CASE basis WHEN 'early' THEN v_assets::DOUBLE WHEN 'late' THEN s_debt::DOUBLE ELSE v_debt::DOUBLE END
   - CASE basis WHEN 'v034' THEN v_delegated::DOUBLE WHEN 'late' THEN s_delegated::DOUBLE ELSE 0.0 END)
  * (t - CASE basis WHEN 'late' THEN s_last::DOUBLE ELSE v_last::DOUBLE END)
  * bps::DOUBLE / 10000.0 / 31556952.0 / pow(10.0, decimals::DOUBLE) AS management_fee
FROM k WHERE basis IS NOT NULL
