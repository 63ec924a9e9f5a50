-- Each row of the enclosing query's `to_score`, with the prediction of every aliased version.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM to_score
), features AS (
    UNPIVOT (
        SELECT row_id, release_speed, spin_rate, spin_direction, pfx_x_hnorm, pfx_z, release_x_hnorm, release_z,
               extension, vaa, if(p_throws = 'L', 1, 0) AS p_throws_L, if(p_throws = 'R', 1, 0) AS p_throws_R,
               if(stand = 'L', 1, 0) AS stand_L, if(stand = 'R', 1, 0) AS stand_R
        FROM numbered
    ) ON COLUMNS(* EXCLUDE row_id) INTO NAME feature VALUE measured
), versions AS (
    SELECT * FROM model_versions JOIN model_aliases USING (version_number)
), nodes AS (
    SELECT model_alias AS alias, unnest(nodes, recursive := true) FROM versions
), visits AS (
    SELECT row_id, alias, tree_id, node_id FROM numbered, nodes WHERE node_id = 0
    UNION ALL
    SELECT row_id, alias, tree_id,
           CASE WHEN measured IS NULL OR isnan(measured) THEN missing_node
                WHEN measured < threshold THEN yes_node ELSE no_node END
    FROM visits JOIN nodes USING (alias, tree_id, node_id) LEFT JOIN features USING (row_id, feature)
    WHERE feature IS NOT NULL
)
SELECT numbered.*, alias, version_number, versions.model_name AS name, input_names,
       base_score + leaves AS prediction
FROM (
    SELECT row_id, alias, sum(leaf_value ORDER BY tree_id) AS leaves
    FROM visits JOIN nodes USING (alias, tree_id, node_id)
    WHERE feature IS NULL
    GROUP BY ALL
)
JOIN numbered USING (row_id)
JOIN versions ON versions.model_alias = alias
