-- The deviation from the plan, with every planned hour kept.
-- uses: hourly_plan_hub as silver_hub_coordinated, gold_different_real_coordinated
SELECT * FROM gold_different_real_coordinated
