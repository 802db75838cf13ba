-- Each node of the input's links (a, b), given both ways, with the lowest node that it reaches.
WITH RECURSIVE lowest(node, root) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM $input
    UNION ALL
    SELECT link.b, min(changed.root)
    FROM lowest changed
    JOIN $input link ON link.a = changed.node
    JOIN recurring.lowest known ON known.node = link.b AND changed.root < known.root
    GROUP BY link.b
)
SELECT * FROM lowest
