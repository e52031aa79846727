WITH RECURSIVE walks AS (
    SELECT old_number, new_payment_number, [old_number] AS visited, new_payment_number AS tip
    FROM load_crosswalk
    UNION ALL
    SELECT w.old_number, w.new_payment_number, list_append(visited, tip), x.new_payment_number
    FROM walks w
    JOIN load_crosswalk x ON x.old_number = tip
    WHERE NOT list_contains(visited, tip)
), longest AS (
    SELECT *, coalesce(list_position(visited, tip) < len(visited), false) AS looped
    FROM walks
    QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY old_number)
)
SELECT old_number,
       if(looped, list_min(visited[list_position(visited, tip):]), tip) AS final_number,
       if(looped, NULL, len(visited) - (visited[-1] = tip)::INTEGER)::INTEGER AS hops,
       looped,
       final_number <> new_payment_number AS one_hop_wrong
FROM longest
