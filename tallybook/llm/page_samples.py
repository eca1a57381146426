"""Labelled text blocks for learning which parts of a web page are its main text.

The pages are made up. Only their structure matters: ``+9`` stands for nine
words of main text, ``-9`` for nine words of anything else.
"""

PAGES = [
    # A news article with everything marked up.
    "<header><p>-4</p><nav><ul><li><a>-1</a><li><a>-1</a><li><a>-2</a></ul></nav></header>"
    "<main><article><h1>+8</h1><p>+3</p><p>+45</p><p>+60</p><h2>+3</h2><p>+1</p><p>+80</p></article>"
    "<aside><h3>-2</h3><p><a>-6</a></p><p>-30</p></aside></main><footer><p>-12</p></footer>",
    # A blog post with long comments and a form.
    "<div class='menu'><a>-1</a> <a>-1</a></div><div class='post'><h2>+5</h2><p>+120</p><p>+12 <a>+2</a> +30</p>"
    "<blockquote>+25</blockquote><p>+2</p></div><div class='comments'><h3>-2</h3><p>-40</p><p>-75</p>"
    "<form><label>-1</label><p>-9</p></form></div><footer>-5</footer>",
    # Old pages that say nothing about their parts.
    "<table><tr><td><a>-1</a><td><a>-1</a><td><a>-2</a></table><h1>+6</h1><p>+70<p>+55<p>+4<p>+90<hr><p><a>-2</a><p><a>-3</a>",
    "<div><a>-1</a></div><div><a>-1</a></div><div><a>-3</a></div><div>+40</div><div>+65</div><div>+28</div><div><a>-4</a></div><div><a>-3</a></div>",
    "<p><a>-1</a> <a>-1</a> <a>-1</a></p><p>+33</p><p>+5</p><p>+41 <a>+3</a></p><p>+17</p><p><a>-2</a> -1 <a>-2</a></p>",
    "<ul><li><a>-2</a><li><a>-1</a><li><a>-1</a></ul><h1>+4</h1><p>+52</p><ul><li>+6<li>+9<li>+7</ul><p>+38</p>",
    # A consent notice, a sidebar and an advert inside the story.
    "<div id='cookie-consent'><p>-35</p><p>-2</p></div><div class='story'><h1>+9</h1><p>+50</p><div class='ad'>-8</div>"
    "<p>+44</p><p>+6</p></div><div class='sidebar'><p>-60</p><p>-7</p><ul><li><a>-5</a><li><a>-6</a></ul></div>",
    # Links to further stories, and one link of its own, at the end of an article.
    "<article><h1>+7</h1><p>+30</p><p><a>+5</a></p><p>+48</p><ul><li><a>-6</a><li><a>-8</a><li><a>-5</a><li><a>-7</a></ul></article>",
    # Short articles: an announcement and a single sentence.
    "<nav><a>-1</a></nav><article><h1>+3</h1><p>+1</p><p>+2</p></article><footer>-20</footer>",
    "<nav><a>-2</a></nav><div class='notice'>-14</div><main><p>+11</p></main><aside>-22</aside><footer>-3</footer>",
    # Pages that start with their article, and links that stand alone in one.
    "<article><h1>+1</h1><p>+9</p></article><footer>-8</footer>",
    "<main><h1>+2</h1><p>+1</p><p>+13</p></main>",
    "<article><h2><a>+5</a></h2><p>+20</p><p><a>+1</a></p><p>+15</p><p><a>+4</a></p></article>",
    "<p>+2</p><p>+36</p><p>+24</p>",
    # A page of nothing but links.
    "<h1>-2</h1><ul><li><a>-3</a><li><a>-4</a><li><a>-2</a><li><a>-3</a></ul>",
    # A manual with a table and code.
    "<nav><ul><li><a>-2</a><li><a>-3</a></ul></nav><main><h1>+2</h1><p>+22</p><pre>+14</pre><table><tr><th>+1<th>+1<tr><td>+2<td>+5</table>"
    "<p>+19</p></main><div class='pager'><a>-1</a> <a>-1</a></div>",
]
