WITH x AS (
  SELECT DISTINCT block, log_index, lower(tx_hash) AS tx, lower(tx_sender) AS tx_sender, lower(token) AS token,
         lower(sender) AS sender, lower(receiver) AS receiver, value, sender_is_contract
  FROM exit_transfers
),
fee AS (
  SELECT c.campaign, x.tx, arg_max(x.value, x.log_index) AS fee
  FROM refund_campaigns c JOIN x ON x.block BETWEEN c.from_block AND c.to_block AND x.token = lower(c.fee_token)
   AND x.receiver = lower(c.collector) AND list_contains(list_transform(c.payers, lambda p: lower(p)), x.sender)
  GROUP BY ALL
),
owed AS (
  SELECT c.campaign, CASE WHEN x.sender_is_contract THEN x.tx_sender ELSE x.sender END AS payee, fee.fee, c.excluded
  FROM refund_campaigns c JOIN x ON x.block BETWEEN c.from_block AND c.to_block
   AND x.receiver = '0x' || repeat('0', 40) AND list_contains(list_transform(c.vaults, lambda p: lower(p)), x.token)
  JOIN fee ON fee.campaign = c.campaign AND fee.tx = x.tx
),
per AS (
  SELECT campaign, payee, sum(fee)::DECIMAL(38, 0) AS refund, count(*) AS withdrawals
  FROM owed WHERE NOT list_contains(list_transform(excluded, lambda p: lower(p)), payee) GROUP BY ALL
)
SELECT *, sum(refund) OVER (PARTITION BY campaign)::DECIMAL(38, 0) AS campaign_refund,
       count(*) OVER (PARTITION BY campaign) AS campaign_payees
FROM per
