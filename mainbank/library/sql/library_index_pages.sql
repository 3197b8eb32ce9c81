-- Items that start in the same three quarters of a page's room share a page, but for one that would overflow it.
-- uses: index_items
WITH headings AS (
    SELECT directory, concat('# ', display_name, E'\n\n## Listado de queries\n') AS heading,
           16384 - 128 - strlen(heading) AS room, room * 3 // 4 AS stride
    FROM library_directory_tree
), placed AS (
    SELECT *, strlen(item || section) AS size, sum(size) OVER (PARTITION BY directory ORDER BY path) AS reach
    FROM headings LEFT JOIN index_items USING (directory)
), paged AS (
    SELECT *, dense_rank() OVER (PARTITION BY directory ORDER BY stretch, reach > stretch * stride + room) AS page
    FROM (SELECT *, (reach - size) // stride AS stretch FROM placed)
)
SELECT directory, concat(directory, '/README', '-' || nullif(page, 1), '.md') AS file_path,
       concat(heading, string_agg(item, '' ORDER BY path), string_agg(section, '' ORDER BY path),
              if(page > 1, concat('[Página anterior](./README', '-' || nullif(page - 1, 1), E'.md)\n\n'), ''),
              if(page < max(page) OVER (PARTITION BY directory),
                 concat('[Página siguiente](./README-', page + 1, E'.md)\n\n'), '')) AS content
FROM paged
GROUP BY directory, heading, page
