SELECT tag, count(*) AS complaints FROM ticket_tags GROUP BY tag
