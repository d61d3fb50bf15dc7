-- uses: label_dimensions
SELECT label_id, dim_name, label_text, false AS is_new FROM stored_labels
UNION ALL
SELECT (SELECT coalesce(max(label_id), 0) FROM stored_labels) + row_number() OVER (ORDER BY first_seq, dim_name),
       dim_name, label_text, true
FROM label_dimensions ANTI JOIN stored_labels USING (dim_name, label_text)
