WITH ${raw}
FROM (
    SELECT listing_id, unnest([
            if(highest_plan_price_usd < starting_price_usd, 'highest_below_starting', NULL),
            if(plan_count = 1 AND highest_plan_price_usd > starting_price_usd, 'one_plan_two_prices', NULL),
            if(plan_count = 1 AND free_plan AND starting_price_usd > 0, 'one_plan_free_and_paid', NULL),
            if(NOT free_plan AND highest_plan_price_usd = 0, 'paid_only_without_price', NULL)]) AS problem,
        tool_name, free_plan, starting_price_usd, highest_plan_price_usd, plan_count
    FROM raw)
WHERE problem IS NOT NULL
