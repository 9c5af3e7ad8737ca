SELECT * FROM category_names
UNION ALL
SELECT * FROM (
    VALUES ('pc_gamer', 'pc_gaming'),
           ('portateis_cozinha_e_preparadores_de_alimentos', 'portable_kitchen_appliances'),
           ('unknown', 'unknown')
) AS extra (name, english)
WHERE name NOT IN (SELECT product_category_name FROM category_names)
