SELECT row_number() OVER (ORDER BY count(*) DESC, department_id)::INTEGER AS place,
    department_id, department, count(*) AS occurrences
FROM standing_items JOIN products USING (product_id) JOIN departments USING (department_id)
GROUP BY department_id, department QUALIFY place <= 10
