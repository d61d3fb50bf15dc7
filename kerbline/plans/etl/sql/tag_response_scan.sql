-- uses: parsed_responses
SELECT response_id, point_id, outcome, tag_count, highway, surface, lit, oneway, maxspeed FROM parsed_responses
