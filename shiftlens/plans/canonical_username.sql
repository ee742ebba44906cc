-- One username per employee: the greatest by binary string order.
SELECT employee_id, max(username) AS username FROM employee_info GROUP BY 1 ORDER BY 1
