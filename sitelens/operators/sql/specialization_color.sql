-- Map colour per distinct specialization label.
SELECT label, CASE label WHEN 'Consulta de enfermería' THEN '#007bff' WHEN 'Médico' THEN '#28a745'
  WHEN 'Pediatría' THEN '#e67e22' WHEN 'Urgencias' THEN '#e74c3c' WHEN 'Farmacia' THEN '#8e44ad'
  ELSE '#007bff' END AS colour FROM (SELECT DISTINCT specialization_display_text AS label FROM shift_feed)
