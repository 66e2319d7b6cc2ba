-- The class of every stored delay.
SELECT DISTINCT departuredelay,
    ['no_delay', 'max_5min_delay', 'more_than_5min_delay'][1 + (departuredelay <> 0)::INT + (departuredelay > 300)::INT]
        AS delay_category
FROM rail_connections
