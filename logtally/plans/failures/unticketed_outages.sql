SELECT *
FROM {{episodes}} AS episode
WHERE NOT EXISTS (
    SELECT 1 FROM {{tickets}} AS ticket
    WHERE ticket.service = episode.service AND ticket.ended_at > ticket.started_at
      AND ticket.started_at < episode.ended_at AND ticket.ended_at > episode.started_at
)
