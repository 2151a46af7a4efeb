WITH {state},
{prices}
SELECT token, block, price FROM prices
