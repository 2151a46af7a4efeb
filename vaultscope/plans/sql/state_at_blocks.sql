WITH {state},
series AS (SELECT contract, field, arg, min(block) AS fb FROM st GROUP BY ALL),
probes AS (SELECT s.contract, s.field, s.arg, b.block FROM series s JOIN blocks b ON b.block >= s.fb)
SELECT p.contract, p.field, p.arg, p.block, st.value
FROM probes p ASOF LEFT JOIN st
  ON p.contract = st.contract AND p.field = st.field AND p.arg = st.arg AND p.block >= st.block
