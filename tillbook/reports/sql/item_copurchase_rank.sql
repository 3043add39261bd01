WITH RECURSIVE arcs AS (
    SELECT item_a, item_b, pair_baskets / sum(pair_baskets) OVER (PARTITION BY item_a) AS share
    FROM ${shared_baskets}
    WHERE pair_baskets >= 2
), nodes AS (
    SELECT item_a AS item_key, count(*) AS neighbours, count(*) OVER () AS n
    FROM arcs
    GROUP BY item_a
), ranks (iteration, item_key, n, score) AS (
    SELECT 0, item_key, n, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, item_b, n, 0.15::DOUBLE / n + 0.85::DOUBLE * sum(score * share)
    FROM ranks JOIN arcs ON item_a = item_key
    WHERE iteration < 10
    GROUP BY iteration, item_b, n
)
SELECT item_key, neighbours, score FROM ranks JOIN nodes USING (item_key) WHERE iteration = 10
