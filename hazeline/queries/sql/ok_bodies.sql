-- uses: response_bodies, payload_status
SELECT feed, payload_id, doc FROM response_bodies JOIN payload_status USING (feed, payload_id) WHERE status = 'ok'
