SELECT *, 'login fail' AS message
FROM failure_pairs
