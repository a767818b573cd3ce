SELECT id, email, name, available,
       instant(created_at) AS created_at, instant(updated_at) AS updated_at
FROM agents
